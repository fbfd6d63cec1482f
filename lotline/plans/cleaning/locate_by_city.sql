WITH homes AS (
    SELECT *, latitude IS NOT NULL AND longitude IS NOT NULL AS by_zip FROM {{located_listings}}
), centres AS (
    SELECT state, city, median(latitude) AS lat, median(longitude) AS lng
    FROM homes WHERE by_zip GROUP BY ALL
)
SELECT listing_id,
    if(by_zip, homes.latitude, lat) AS latitude,
    if(by_zip, homes.longitude, lng) AS longitude,
    CASE WHEN by_zip THEN 'zip' WHEN lat IS NOT NULL THEN 'city' ELSE 'none' END AS location_source
FROM homes LEFT JOIN centres USING (state, city)
