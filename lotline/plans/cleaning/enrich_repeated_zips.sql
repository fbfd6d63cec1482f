SELECT listing_id, revision_id,
    CASE WHEN isfinite(lat) THEN lat END AS latitude,
    CASE WHEN isfinite(lng) THEN lng END AS longitude,
    count(revision_id) OVER (PARTITION BY listing_id) AS n_matches
FROM listings LEFT JOIN zip_revisions ON zip = zip_code
