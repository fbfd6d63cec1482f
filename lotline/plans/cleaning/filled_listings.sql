-- The kept rows of `homes` with gaps filled from `donors`; the caller defines both as located rows.
SELECT listing_id, zip_code, homes.bed, homes.bath,
    coalesce(acre_lot, (SELECT median(acre_lot) FROM donors WHERE is_kept AND is_sold = 1))
        AS acre_lot,
    house_size, latitude, longitude, is_near_store, is_sold, year_sold, month_sold,
    coalesce(homes.price, rooms.middle, (SELECT median(price) FROM donors)) AS price,
    homes.price IS NULL AS price_imputed
FROM homes
LEFT JOIN (SELECT bed, bath, median(price) AS middle FROM donors GROUP BY ALL) rooms
    ON rooms.bed = homes.bed AND rooms.bath = homes.bath
WHERE is_kept
