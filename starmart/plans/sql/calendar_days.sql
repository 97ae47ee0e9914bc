-- The days of the default calendar.
SELECT DATE '2016-01-01' + range::INTEGER AS date_actual FROM range(1096)
