-- Every exported line, split into fields, with the names of its file's header.
SELECT file_name, line_no,
    line NOT IN ('', header) AS is_data,
    string_split(header, ',') AS names,
    string_split(line, ',') AS fields,
    len(fields) != len(names) AS ragged
FROM (SELECT *, arg_min(line, line_no) OVER (PARTITION BY file_name) AS header FROM dataset_lines)
