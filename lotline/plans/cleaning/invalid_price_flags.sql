SELECT listing_id, raw_price AS price, l.price IS NULL AS is_invalid FROM {{parsed_listings}} l
