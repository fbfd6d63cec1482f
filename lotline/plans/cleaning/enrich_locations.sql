SELECT listing_id, zip_code, is_near_store, latitude, longitude FROM {{located_listings}}
