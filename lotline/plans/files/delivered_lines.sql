-- Every non-empty line of the deliveries with its unquoted fields, its header, and any fault.
WITH files AS (
    SELECT file_id, list_filter(
        regexp_split_to_array(regexp_replace(content, '^\x{FEFF}', ''), '\r?\n'),
        lambda line: line <> '') AS lines
    FROM listing_files
), cut AS (
    SELECT *, list_transform(
        regexp_extract_all(line || ',', '("(?:[^"]|"")*"[^,]*|[^,]*),', 1),
        lambda f: if(prefix(f, '"'), regexp_replace(f[2:], '(?s)"(?:(")|(.*))', '\1\2', 'g'), f)
    ) AS fields
    FROM (SELECT file_id, unnest(lines) AS line, generate_subscripts(lines, 1) - 1 AS line_number
          FROM files)
)
SELECT cut.file_id, cut.line_number, cut.line, head.fields AS header,
    list_transform(cut.fields,
        lambda f: if(f IN ('', 'NA', 'N/A', 'NaN', 'NULL', 'null'), NULL, f)) AS fields,
    CASE WHEN regexp_full_match(cut.line, '(("([^"]|"")*")?([^",][^,]*)?,)*"([^"]|"")*')
         THEN 'unclosed_quote'
         WHEN len(cut.fields) <> len(head.fields) THEN 'field_count' END AS reason
FROM cut JOIN cut head ON head.file_id = cut.file_id AND head.line_number = 0
