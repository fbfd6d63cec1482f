WITH names AS (
    SELECT * FROM unnest([
        'bed', 'bath', 'acre_lot', 'house_size', 'latitude', 'longitude',
        'is_near_store', 'is_sold', 'year_sold', 'month_sold', 'price'
    ]) WITH ORDINALITY columns(name, position)
), pairs AS (
    SELECT a.name AS column_a, b.name AS column_b, row[a.position] AS x, row[b.position] AS y
    FROM names a JOIN names b ON a.position < b.position
    LEFT JOIN (SELECT features || [price] AS row FROM {{unscaled_vectors}})
        ON row[a.position] IS NOT NULL AND row[b.position] IS NOT NULL
)
SELECT column_a, column_b, count(x) AS n_rows,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM pairs
GROUP BY column_a, column_b
