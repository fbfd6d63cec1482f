WITH cells AS (
    SELECT file_id, generate_subscripts(header, 1)::INTEGER AS column_position,
        unnest(header) AS column_name, unnest(if(line_number > 0, fields, [])) AS field
    FROM {{delivered_lines}}
    WHERE line_number = 0 OR reason IS NULL
)
SELECT file_id, column_position, column_name,
    CASE WHEN bool_and(regexp_full_match(field, ' *[+-]?[0-9]+ *')
                       AND TRY_CAST(field AS BIGINT) IS NOT NULL) FILTER (field IS NOT NULL)
         THEN 'integer'
         WHEN bool_and(
             regexp_full_match(field, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
             AND isfinite(TRY_CAST(field AS DOUBLE)) IS TRUE) FILTER (field IS NOT NULL)
         THEN 'double'
         ELSE 'string' END AS inferred_type,
    count(field) AS n_values
FROM cells
GROUP BY file_id, column_position, column_name
