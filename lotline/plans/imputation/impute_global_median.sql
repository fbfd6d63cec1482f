SELECT listing_id, coalesce(c.price, overall) AS price,
    CASE WHEN c.price IS NOT NULL THEN 'own' WHEN overall IS NOT NULL THEN 'global'
         ELSE 'none' END AS price_source
FROM {{price_candidates}} c
