SELECT DISTINCT zip_code, is_near_store FROM {{located_listings}}
