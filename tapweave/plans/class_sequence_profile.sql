SELECT label, position,
    count(*) AS num_flows,
    avg((d = 1)::INT) AS forward_share,
    avg(p) AS mean_size,
    quantile_disc(p, 0.5) AS median_size,
    quantile_disc(t, 0.5) FILTER (isfinite(t) AND num_packets > position) AS median_gap
FROM flow_cells
WHERE d IN (1, -1)
GROUP BY label, position
