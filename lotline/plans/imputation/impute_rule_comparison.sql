SELECT listing_id, overall AS by_global_median,
    coalesce(median_price, overall) AS by_group_median,
    coalesce(first_price, overall) AS by_group_first
FROM {{price_candidates}}
WHERE price IS NULL
