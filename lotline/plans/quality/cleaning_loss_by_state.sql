SELECT state, count(*) AS n_listings,
    count(*) FILTER (is_kept) AS n_kept,
    count(*) FILTER (is_kept AND price IS NULL) AS n_price_gaps,
    count(*) FILTER (is_kept AND acre_lot IS NULL) AS n_lot_gaps,
    median(price) FILTER (is_kept) AS median_price_kept,
    median(price) FILTER (NOT is_kept) AS median_price_dropped
FROM {{located_listings}}
GROUP BY state
