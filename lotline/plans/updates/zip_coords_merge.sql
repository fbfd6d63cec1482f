WITH winners AS (
    SELECT zip, lat, lng, revision_id FROM zip_revisions
    WHERE zip IS NOT NULL AND isfinite(lat) AND isfinite(lng)
    QUALIFY row_number() OVER (
        PARTITION BY zip ORDER BY released_on DESC NULLS LAST, revision_id DESC) = 1
)
SELECT * FROM winners
UNION ALL
SELECT zip, lat, lng, NULL FROM zip_coords ANTI JOIN winners USING (zip)
