WITH homes AS (
    SELECT zip_code_prefix, latitude, longitude, count(*) AS customers
    FROM dim_customer
    JOIN dim_geolocation ON zip_code_prefix = customer_zip_code_prefix
    GROUP BY ALL
), shops AS (
    FROM dim_seller JOIN dim_geolocation ON zip_code_prefix = seller_zip_code_prefix
), trips AS (
    SELECT
        a.zip_code_prefix,
        customers,
        seller_id,
        2 * 6371 * asin(sqrt(
            sin(radians(a.latitude - b.latitude) / 2) ** 2
            + cos(radians(a.latitude)) * cos(radians(b.latitude))
            * sin(radians(a.longitude - b.longitude) / 2) ** 2
        )) AS km
    FROM homes a
    LEFT JOIN shops b ON true
)
SELECT
    zip_code_prefix,
    customers,
    count(*) FILTER (km <= 50) AS sellers_within_50km,
    first(seller_id ORDER BY km, seller_id) AS nearest_seller_id,
    min(km) AS nearest_km
FROM trips
GROUP BY ALL
