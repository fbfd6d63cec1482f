SELECT count(*) AS n_listings, count(*) FILTER (price IS NULL) AS n_invalid FROM {{parsed_listings}}
