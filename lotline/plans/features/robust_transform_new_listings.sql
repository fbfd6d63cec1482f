WITH training AS {{clean_listings}}, targets AS {{clean_new_listings}}
SELECT * EXCLUDE (zip_code, price_imputed) FROM {{robust_scaled}}
