SELECT bed, bath,
    count(*) AS n_listings,
    count(*) - count(price) AS n_invalid,
    median(price) AS median_price,
    min_by(price, listing_id) FILTER (price IS NOT NULL) AS first_price
FROM {{parsed_listings}}
WHERE bed IS NOT NULL AND bath IS NOT NULL
GROUP BY ALL
