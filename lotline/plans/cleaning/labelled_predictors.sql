SELECT * EXCLUDE (zip_code, price_imputed) FROM {{clean_listings}}
