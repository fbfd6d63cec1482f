SELECT listing_id, bed, bath, price FROM {{parsed_listings}} WHERE price IS NOT NULL
