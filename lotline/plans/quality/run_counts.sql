SELECT count(*) AS n_loaded,
    count(prev_sold_date) AS n_sold,
    count(*) - count(price) AS n_invalid_price,
    count(*) FILTER (price IS NULL AND median_price IS NULL) > 0 AS needs_fallback,
    count(*) FILTER (is_kept) AS n_kept,
    n_kept - (n_kept + 4) // 5 AS n_train,
    (n_kept + 4) // 5 AS n_test
FROM {{located_listings}} LEFT JOIN {{price_group_stats}} USING (bed, bath)
