SELECT listing_id AS id, longitude AS x, latitude AS y FROM {{located_listings}}
