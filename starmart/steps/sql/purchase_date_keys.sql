SELECT *, strftime(date_actual, '%Y%m%d')::INTEGER AS date_sk FROM purchase_dates
