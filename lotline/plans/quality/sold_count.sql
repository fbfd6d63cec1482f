SELECT count(*) AS n_listings, count(prev_sold_date) AS n_sold FROM listings
