SELECT path,
    regexp_extract(path, '(?s)^(.*)/', 1) AS folder,
    string_split(path, '/')[-1] AS file_name,
    if(contains(file_name, '.'), string_split(file_name, '.')[-1], NULL) AS extension,
    octet_length(content) AS num_bytes
FROM captures
WHERE NOT regexp_matches(path, '\.(json|csv|txt|data)$')
