WITH flags AS (
    SELECT
        fields[list_position(names, 'tls')] AS tls,
        fields[list_position(names, 'https')] AS https,
        fields[list_position(names, 'http2')] AS http2
    FROM export_lines
    WHERE is_data
)
SELECT *, count(*) AS num_flows
FROM (SELECT nullif(regexp_extract(COLUMNS(*), '^-?[0-9]{1,18}$'), '')::BIGINT FROM flags)
GROUP BY ALL
