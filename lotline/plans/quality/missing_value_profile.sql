WITH cells AS (
    SELECT state, unnest([
        {'column_name': 'price', 'missing': raw_price IS NULL, 'gap': price IS NULL},
        ('bed', bed IS NULL, false),
        ('bath', bath IS NULL, false),
        ('acre_lot', acre_lot IS NULL, false),
        ('zip_code', zip_code IS NULL, false),
        ('house_size', house_size IS NULL, false),
        ('prev_sold_date', prev_sold_date IS NULL, sold_on IS NULL)
    ], recursive := true)
    FROM {{parsed_listings}}
)
SELECT state, column_name, count(*) AS n_rows,
    count(*) FILTER (missing) AS n_missing,
    count(*) FILTER (gap AND NOT missing) AS n_unusable,
    bool_or(missing) AS any_missing
FROM cells
GROUP BY ALL
