WITH points AS (
    SELECT DISTINCT geolocation_zip_code_prefix AS zip, y.as_number AS north, x.as_number AS east
    FROM raw_geolocation
    JOIN readings y ON y.text = geolocation_lat
    JOIN readings x ON x.text = geolocation_lng
    WHERE zip <> '' AND abs(north) <= 90 AND abs(east) <= 180
), cities AS (
    SELECT geolocation_zip_code_prefix AS zip, geolocation_city AS city, count(*) AS n
    FROM raw_geolocation WHERE city <> '' GROUP BY ALL
), states AS (
    SELECT geolocation_zip_code_prefix AS zip, geolocation_state AS state, count(*) AS n
    FROM raw_geolocation WHERE state <> '' GROUP BY ALL
)
SELECT
    zip AS zip_code_prefix,
    median(north::VARCHAR::DOUBLE) AS latitude,
    median(east::VARCHAR::DOUBLE) AS longitude,
    count(*) AS point_count,
    city,
    state
FROM points
LEFT JOIN (SELECT DISTINCT ON (zip) zip, city FROM cities ORDER BY n DESC, city) USING (zip)
LEFT JOIN (SELECT DISTINCT ON (zip) zip, state FROM states ORDER BY n DESC, state) USING (zip)
GROUP BY ALL
