SELECT file_id, file_name, coalesce(n_loaded, 0) AS n_loaded,
    coalesce(n_malformed, 0) AS n_malformed, coalesce(n_sold, 0) AS n_sold
FROM listing_files
LEFT JOIN (
    SELECT file_id, count(*) AS n_loaded, count(prev_sold_date) AS n_sold
    FROM {{csv_scan}} GROUP BY file_id
) USING (file_id)
LEFT JOIN (
    SELECT file_id, count(*) AS n_malformed FROM {{csv_quarantine}} GROUP BY file_id
) USING (file_id)
