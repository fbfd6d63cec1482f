WITH parsed AS {{parsed_listings}}
SELECT column_name, raw_text, count(*) AS n_listings, min(listing_id) AS first_listing_id
FROM (
    SELECT 'price' AS column_name, raw_price AS raw_text, listing_id
    FROM parsed WHERE listed_price IS NULL
    UNION ALL
    SELECT 'prev_sold_date', prev_sold_date, listing_id FROM parsed WHERE sold_on IS NULL
)
WHERE raw_text IS NOT NULL
GROUP BY ALL
