WITH trips AS (
    SELECT
        price,
        freight_value,
        2 * 6371 * asin(sqrt(
            sin(radians(a.latitude - b.latitude) / 2) ** 2
            + cos(radians(a.latitude)) * cos(radians(b.latitude))
            * sin(radians(a.longitude - b.longitude) / 2) ** 2
        )) AS km
    FROM delivered_rows
    LEFT JOIN dim_geolocation a ON a.zip_code_prefix = seller_zip_code_prefix
    LEFT JOIN dim_geolocation b ON b.zip_code_prefix = customer_zip_code_prefix
)
SELECT
    (floor(km / 250) * 250)::INTEGER AS band_km,
    count(*) AS items_sold,
    sum(price)::DECIMAL(20, 2) AS revenue,
    sum(freight_value)::DECIMAL(20, 2) AS freight,
    round(avg(freight_value)::DECIMAL(32, 9), 2)::DECIMAL(20, 2) AS avg_freight,
    avg(km) AS avg_km
FROM trips
GROUP BY ALL
