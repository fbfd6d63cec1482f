SELECT listing_id, zip_code, house_size IS NULL AS size_missing,
    CASE WHEN zip_code IS NULL THEN 'no_zip' WHEN NOT in_directory THEN 'unknown_zip'
         WHEN latitude IS NULL OR longitude IS NULL THEN 'no_coordinates' END AS location_gap
FROM {{located_listings}}
WHERE NOT is_kept
