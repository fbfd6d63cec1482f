SELECT state,
    count(*) FILTER (is_near_store = 1) AS n_near,
    count(*) FILTER (is_near_store = 0) AS n_other,
    median(price) FILTER (is_near_store = 1) AS median_near,
    median(price) FILTER (is_near_store = 0) AS median_other,
    median_near / median_other AS price_ratio
FROM {{located_listings}}
WHERE price IS NOT NULL
GROUP BY state
