SELECT zip_code, latitude, longitude, is_near_store,
    count(*) AS n_listings,
    count(*) FILTER (is_sold = 1) AS n_sold,
    count(*) FILTER (price_imputed) AS n_price_imputed,
    median(price) AS median_price,
    median(house_size) AS median_house_size,
    median(acre_lot) AS median_acre_lot
FROM {{clean_listings}}
GROUP BY ALL
