SELECT listing_id, zip_code, latitude, longitude FROM {{located_listings}}
