FROM raw_geolocation points(zip_code_prefix, latitude, longitude, city, state)
WHERE zip_code_prefix <> ''
