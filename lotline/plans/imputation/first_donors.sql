SELECT bed, bath, listing_id, price AS first_price
FROM {{price_donors}}
WHERE bed IS NOT NULL AND bath IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY bed, bath ORDER BY listing_id) = 1
