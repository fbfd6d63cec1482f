-- Each change once, parsed and located as a listing whose id is the change_id.
WITH listings AS (SELECT DISTINCT * REPLACE (change_id AS listing_id) FROM listing_changes)
SELECT home.*, change.listing_id AS changed_listing, change.changed_at,
    change.change_type = 'remove' AS is_removed
FROM {{located_listings}} home
JOIN (SELECT DISTINCT * FROM listing_changes) change ON change.change_id = home.listing_id
