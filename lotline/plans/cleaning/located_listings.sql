-- The parsed listings with coordinates, the store flag, and whether cleaning keeps them.
SELECT l.*,
    z.zip IS NOT NULL AS in_directory,
    CASE WHEN isfinite(z.lat) THEN z.lat END AS latitude,
    CASE WHEN isfinite(z.lng) THEN z.lng END AS longitude,
    (s.zip IS NOT NULL)::INTEGER AS is_near_store,
    coalesce(house_size IS NOT NULL AND isfinite(z.lat) AND isfinite(z.lng), false) AS is_kept
FROM {{parsed_listings}} l
LEFT JOIN zip_coords z ON z.zip = l.zip_code
LEFT JOIN (SELECT DISTINCT zip FROM stores) s ON s.zip = l.zip_code
