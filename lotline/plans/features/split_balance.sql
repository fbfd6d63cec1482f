WITH names AS (
    SELECT ['bed', 'bath', 'acre_lot', 'house_size', 'latitude', 'longitude',
            'is_near_store', 'is_sold', 'year_sold', 'month_sold', 'price'] AS names
), cells AS (
    SELECT listing_id, split, unnest(names) AS column_name, unnest(features || [price]) AS value
    FROM {{unscaled_vectors}} JOIN {{split_exact}} USING (listing_id), names
)
SELECT split, column_name, count(listing_id) AS n_rows, count(value) AS n_values,
    avg(value) AS mean_value, min(value) AS min_value,
    median(value) AS median_value, max(value) AS max_value
FROM (SELECT split, unnest(names) AS column_name FROM names, unnest(['train', 'test']) sides(split))
LEFT JOIN cells USING (split, column_name)
GROUP BY ALL
