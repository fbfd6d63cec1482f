SELECT changed_listing AS listing_id, c.listing_id AS change_id, is_removed,
    if(is_removed, NULL, price) AS price, if(is_removed, NULL, zip_code) AS zip_code,
    count(*) OVER (PARTITION BY changed_listing) AS n_changes
FROM {{located_changes}} c
QUALIFY row_number() OVER (
    PARTITION BY changed_listing ORDER BY changed_at DESC, c.listing_id DESC) = 1
