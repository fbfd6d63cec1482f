WITH markets AS (
    SELECT zip_code, latitude, longitude, count(*) AS n_listings, median(price) AS median_price
    FROM {{located_listings}}
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL
    GROUP BY ALL
), sites AS (
    SELECT * FROM zip_coords SEMI JOIN stores USING (zip) WHERE isfinite(lat) AND isfinite(lng)
), closest AS (
    SELECT zip_code, min({
        'km': 2 * 6371 * asin(least(1, sqrt(
            sin(radians(lat - latitude) / 2) ** 2
            + cos(radians(lat)) * cos(radians(latitude))
            * sin(radians(lng - longitude) / 2) ** 2))),
        'zip': zip}) AS store
    FROM markets, sites
    GROUP BY zip_code
)
SELECT zip_code, store.zip AS store_zip, store.km AS distance_km, n_listings, median_price
FROM markets LEFT JOIN closest USING (zip_code)
