-- Every listing's valid price beside the values that could stand in for it.
SELECT listing_id, price, median_price, first_price, median(price) OVER () AS overall
FROM {{parsed_listings}} LEFT JOIN {{price_group_stats}} USING (bed, bath)
