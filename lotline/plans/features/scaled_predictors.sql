WITH training AS {{clean_listings}}, targets AS (SELECT * FROM training)
SELECT * EXCLUDE (zip_code, price, price_imputed) FROM {{robust_scaled}}
