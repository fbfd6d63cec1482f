SELECT listing_id, bed, bath, coalesce(n, 0) AS n_donors, min_price, max_price
FROM {{parsed_listings}}
LEFT JOIN (
    SELECT bed, bath, count(*) AS n, min(price) AS min_price, max(price) AS max_price
    FROM {{price_donors}} GROUP BY ALL
) USING (bed, bath)
