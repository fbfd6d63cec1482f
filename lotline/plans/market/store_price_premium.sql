SELECT is_near_store, count(*) AS n_listings,
    median(imputed.price) AS median_price, avg(imputed.price) AS mean_price,
    median(listed.price) AS median_valid_price
FROM {{located_listings}} listed JOIN {{impute_group_median}} imputed USING (listing_id)
GROUP BY is_near_store
