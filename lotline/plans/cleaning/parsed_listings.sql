-- The listings with their text read and their non-finite numbers as null.
WITH texts AS (
    SELECT *,
        trim(replace(replace(price, '$', ''), ',', ''), ' ') AS price_text,
        regexp_extract(
            trim(prev_sold_date, ' '),
            '(?s)^([0-9]{4})(?:-([0-9]{1,2})(?:-([0-9]{1,2})(?:[ T].*)?)?)?$',
            ['y', 'm', 'd']) AS parts
    FROM listings
), read AS (
    SELECT *,
        CASE WHEN regexp_full_match(price_text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              AND isfinite(TRY_CAST(price_text AS DOUBLE))
             THEN TRY_CAST(price_text AS DOUBLE) END AS listed_price,
        CASE WHEN parts.y NOT IN ('', '0000')
             THEN TRY_CAST(concat_ws('-', parts.y, coalesce(nullif(parts.m, ''), '1'),
                                     coalesce(nullif(parts.d, ''), '1')) AS DATE) END AS sold_on
    FROM texts
)
SELECT listing_id, zip_code, price AS raw_price, listed_price, prev_sold_date, sold_on,
    CASE WHEN listed_price > 0 THEN listed_price END AS price,
    CASE WHEN isfinite(bed) THEN bed END AS bed,
    CASE WHEN isfinite(bath) THEN bath END AS bath,
    CASE WHEN isfinite(acre_lot) THEN acre_lot END AS acre_lot,
    CASE WHEN isfinite(house_size) THEN house_size END AS house_size,
    nullif(lower(trim(state, ' ')), '') AS state,
    nullif(lower(trim(city, ' ')), '') AS city,
    (prev_sold_date IS NOT NULL)::INTEGER AS is_sold,
    coalesce(year(sold_on), 0)::INTEGER AS year_sold,
    coalesce(month(sold_on), 0)::INTEGER AS month_sold
FROM read
