-- Each non-blank text that a product update gives for a number, and the integer that it reads as.
SELECT DISTINCT
    text,
    if(regexp_full_match(text, ' *[+-]?[0-9]+ *'), try_cast(trim(text, ' ') AS INTEGER), NULL) AS as_int
FROM (
    SELECT unnest([
        product_weight_g, product_length_cm, product_height_cm, product_width_cm, product_photos_qty
    ]) AS text
    FROM product_updates
)
WHERE text <> ''
