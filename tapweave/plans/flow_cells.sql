-- One row per stored flow and position.
SELECT flow_id, label, num_packets, unnest(range(1, 31))::INT AS position, unnest(d) AS d, unnest(p) AS p, unnest(t) AS t
FROM (
    SELECT flow_id, label, num_packets, [*COLUMNS('^d_')] AS d, [*COLUMNS('^p_')] AS p, [*COLUMNS('^t_')] AS t
    FROM flow_dataset
)
