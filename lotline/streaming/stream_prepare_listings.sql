WITH donors AS {{located_listings}},
training AS {{clean_listings}},
homes AS (SELECT * FROM {{located_changes}} WHERE NOT is_removed),
targets AS {{filled_listings}},
sides AS (
    WITH listings AS (SELECT * FROM listing_changes) SELECT DISTINCT * FROM {{split_weighted}}
)
SELECT scaled.listing_id AS change_id, sides.*,
    scaled.* EXCLUDE (listing_id, zip_code, price_imputed)
FROM {{robust_scaled}} scaled
JOIN homes ON homes.listing_id = scaled.listing_id
JOIN sides ON sides.listing_id = homes.changed_listing
