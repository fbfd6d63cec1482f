SELECT listing_id, price, median_price AS group_median, price / median_price AS price_ratio
FROM {{price_candidates}}
