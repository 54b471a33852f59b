WITH deviations AS (
    SELECT flow_id, label,
        count(*) OVER usual AS class_flows,
        pow(signed - avg(signed) OVER usual, 2) / (var_pop(signed) OVER usual + 1) AS deviation
    FROM (SELECT *, coalesce(p::DOUBLE * d, 0) AS signed FROM flow_cells)
    WINDOW usual AS (PARTITION BY label, position)
)
SELECT flow_id, label, class_flows, avg(deviation) AS score
FROM deviations
GROUP BY ALL
