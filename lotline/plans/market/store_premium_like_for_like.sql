SELECT state, city, bed, bath,
    count(*) FILTER (is_near_store = 1) AS n_near,
    count(*) FILTER (is_near_store = 0) AS n_other,
    median(price / house_size) FILTER (is_near_store = 1) AS sqft_price_near,
    median(price / house_size) FILTER (is_near_store = 0) AS sqft_price_other,
    sqft_price_near / sqft_price_other AS price_ratio
FROM {{located_listings}}
WHERE house_size > 0 AND COLUMNS(['price', 'state', 'city', 'bed', 'bath']) IS NOT NULL
GROUP BY state, city, bed, bath
HAVING n_near > 0 AND n_other > 0
