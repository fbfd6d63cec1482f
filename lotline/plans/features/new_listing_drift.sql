WITH arrivals AS (
    SELECT * FROM {{latest_changes}} ANTI JOIN listings USING (listing_id)
    WHERE change_type <> 'remove'
), cells AS (
    SELECT is_old,
        unnest(['bed', 'bath', 'acre_lot', 'house_size', 'latitude', 'longitude',
                'is_near_store', 'is_sold', 'year_sold', 'month_sold', 'price']) AS column_name,
        unnest([bed, bath, acre_lot, house_size, latitude, longitude,
                is_near_store, is_sold, year_sold, month_sold, price]) AS value
    FROM (
        SELECT *, true AS is_old FROM {{located_listings}}
        UNION ALL
        SELECT *, false FROM (WITH listings AS (FROM arrivals) FROM {{located_listings}})
    )
    WHERE is_kept
), deciles AS (
    SELECT column_name,
        [sorted[floor(tenth / 10 * (len(sorted) - 1))::BIGINT + 1] FOR tenth IN range(1, 10)] edges
    FROM (
        SELECT column_name, list(value ORDER BY value) FILTER (is_old AND value IS NOT NULL) sorted
        FROM cells GROUP BY column_name
    )
), bins AS (
    SELECT column_name, count(*) FILTER (is_old) AS a, count(*) FILTER (NOT is_old) AS b
    FROM cells JOIN deciles USING (column_name)
    GROUP BY column_name, value IS NULL,
        list_sum([if(value > edge, 1, 0) FOR edge IN edges]),
        list_sum([if(value = edge, 1, 0) FOR edge IN edges]) > 1
), shares AS (
    SELECT *,
        (a + 0.5) / sum(a + 0.5) OVER (PARTITION BY column_name) AS p,
        (b + 0.5) / sum(b + 0.5) OVER (PARTITION BY column_name) AS q
    FROM bins
)
SELECT column_name, sum(a)::BIGINT AS n_old, sum(b)::BIGINT AS n_new,
    if(n_old > 0 AND n_new > 0, sum((q - p) * ln(q / p)), NULL) AS stability_index
FROM shares
GROUP BY column_name
