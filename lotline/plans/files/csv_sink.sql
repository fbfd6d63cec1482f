SELECT listing_id,
    nullif(price, '') AS price,
    CASE WHEN isfinite(bed) THEN bed END AS bed,
    CASE WHEN isfinite(bath) THEN bath END AS bath,
    CASE WHEN isfinite(acre_lot) THEN acre_lot END AS acre_lot,
    nullif(street, '') AS street,
    nullif(city, '') AS city,
    nullif(state, '') AS state,
    zip_code,
    CASE WHEN isfinite(house_size) THEN house_size END AS house_size,
    nullif(prev_sold_date, '') AS prev_sold_date,
    nullif(remarks, '') AS remarks
FROM listings
