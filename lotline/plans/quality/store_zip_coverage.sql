SELECT zip, n_store_rows, count(listing_id) AS n_listings, count(*) FILTER (is_kept) AS n_kept
FROM (SELECT zip, count(*) AS n_store_rows FROM stores GROUP BY zip)
LEFT JOIN {{located_listings}} ON zip_code = zip
GROUP BY ALL
