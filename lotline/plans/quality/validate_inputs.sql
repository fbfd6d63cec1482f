WITH checks AS (
    SELECT 'listing_id_repeated' AS check_name,
        listing_id IS NULL OR count(*) OVER (PARTITION BY listing_id) > 1 AS failed FROM listings
    UNION ALL SELECT 'listing_zip_missing', zip_code IS NULL FROM listings
    UNION ALL SELECT 'listing_zip_unknown',
        zip_code IS NOT NULL AND NOT EXISTS (FROM zip_coords WHERE zip = zip_code) FROM listings
    UNION ALL SELECT 'listing_size_missing', isfinite(house_size) IS NOT TRUE FROM listings
    UNION ALL SELECT 'store_zip_missing', zip IS NULL FROM stores
    UNION ALL SELECT 'store_zip_unknown',
        zip IS NOT NULL AND NOT EXISTS (FROM zip_coords z WHERE z.zip = stores.zip) FROM stores
    UNION ALL SELECT 'coords_zip_repeated',
        zip IS NULL OR count(*) OVER (PARTITION BY zip) > 1 FROM zip_coords
    UNION ALL SELECT 'coords_missing', (isfinite(lat) AND isfinite(lng)) IS NOT TRUE FROM zip_coords
)
SELECT check_name, count(failed) AS n_rows, count(*) FILTER (failed) AS n_failed,
    suffix(check_name, '_repeated') AND n_failed > 0 AS blocks_run
FROM unnest([
    'listing_id_repeated', 'listing_zip_missing', 'listing_zip_unknown', 'listing_size_missing',
    'store_zip_missing', 'store_zip_unknown', 'coords_zip_repeated', 'coords_missing'
]) names(check_name)
LEFT JOIN checks USING (check_name)
GROUP BY check_name
