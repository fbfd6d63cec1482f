SELECT zip_code, in_directory, count(*) AS n_listings, count(house_size) AS n_recoverable
FROM {{located_listings}}
WHERE zip_code IS NOT NULL AND (latitude IS NULL OR longitude IS NULL)
GROUP BY ALL
