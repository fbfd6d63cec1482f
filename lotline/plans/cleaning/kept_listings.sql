SELECT listing_id, house_size, latitude, longitude FROM {{located_listings}} WHERE is_kept
