SELECT changed_at::DATE AS change_day, count(*) AS n_changes,
    count(*) FILTER (is_removed) AS n_removed,
    count(*) FILTER (NOT is_removed AND is_sold = 1) AS n_sold,
    count(*) FILTER (NOT is_removed AND is_near_store = 1) AS n_near_store,
    count(*) FILTER (NOT is_removed AND price IS NULL) AS n_invalid_price,
    count(*) FILTER (NOT is_removed AND is_kept) AS n_kept
FROM {{located_changes}}
GROUP BY change_day
