SELECT is_sold, year_sold, month_sold, is_near_store,
    count(*) AS n_listings, count(price) AS n_priced, median(price) AS median_price
FROM {{located_listings}}
GROUP BY ALL
