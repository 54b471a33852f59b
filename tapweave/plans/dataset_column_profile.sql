WITH cells AS (
    SELECT column_name,
        if(is_data AND NOT ragged, fields[list_position(names, column_name)], NULL) AS field,
        try_cast(regexp_extract(field, '^-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?$') AS DOUBLE) AS number
    FROM (SELECT *, unnest(list_distinct(names)) AS column_name FROM export_lines)
)
SELECT column_name,
    coalesce(['int', 'bigint', 'double'][max(CASE
        WHEN regexp_full_match(field, '-?[0-9]{1,18}') THEN if(try_cast(field AS INT) IS NULL, 2, 1)
        WHEN isfinite(number) OR field IN ('NaN', 'Infinity', '-Infinity') THEN 3
        WHEN field != '' THEN 4
    END)], 'string') AS inferred_type,
    count(*) FILTER (field != '') AS num_values,
    count(*) FILTER (field = '') AS num_empty,
    min(number) FILTER (isfinite(number)) AS min_value,
    max(number) FILTER (isfinite(number)) AS max_value
FROM cells
GROUP BY column_name
