WITH records AS (
    SELECT *,
        list_transform(fields, lambda f: if(
            regexp_full_match(f, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
            AND isfinite(TRY_CAST(f AS DOUBLE)), f, NULL)) AS numbers,
        list_transform(numbers, lambda f: if(
            f::DOUBLE = floor(f::DOUBLE), TRY_CAST(f AS BIGINT), NULL)) AS wholes
    FROM {{delivered_lines}}
    WHERE line_number > 0 AND reason IS NULL
)
SELECT file_id,
    wholes[list_position(header, 'listing_id')] AS listing_id,
    fields[list_position(header, 'price')] AS price,
    numbers[list_position(header, 'bed')]::DOUBLE AS bed,
    numbers[list_position(header, 'bath')]::DOUBLE AS bath,
    numbers[list_position(header, 'acre_lot')]::DOUBLE AS acre_lot,
    fields[list_position(header, 'street')] AS street,
    fields[list_position(header, 'city')] AS city,
    fields[list_position(header, 'state')] AS state,
    wholes[list_position(header, 'zip_code')] AS zip_code,
    numbers[list_position(header, 'house_size')]::DOUBLE AS house_size,
    fields[list_position(header, 'prev_sold_date')] AS prev_sold_date
FROM records
