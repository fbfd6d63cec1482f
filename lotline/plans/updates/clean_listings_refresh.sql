WITH stale AS {{clean_listings}},
merged_listings AS {{listings_merge}},
merged_coords AS {{zip_coords_merge}},
fresh AS (
    WITH listings AS (SELECT * FROM merged_listings), zip_coords AS (SELECT * FROM merged_coords)
    SELECT * FROM {{clean_listings}}
)
SELECT listing_id,
    if(listing_id IN (SELECT listing_id FROM stale), 'update', 'insert') AS difference,
    * EXCLUDE listing_id
FROM (SELECT * FROM fresh EXCEPT SELECT * FROM stale)
UNION ALL BY NAME
SELECT listing_id, 'delete' AS difference FROM stale ANTI JOIN fresh USING (listing_id)
