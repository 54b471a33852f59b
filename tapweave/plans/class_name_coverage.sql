WITH matches AS (
    SELECT label_id, label_id = max(label_id) OVER (PARTITION BY path) AS wins
    FROM captures JOIN class_names ON contains(path, name)
    WHERE NOT regexp_matches(path, '\.(json|csv|txt|data)$')
)
SELECT label_id, name,
    (SELECT count(*) FROM matches WHERE label_id = own.label_id) AS num_matched,
    (SELECT count(*) FROM matches WHERE label_id = own.label_id AND wins) AS num_labelled,
    (SELECT max(label_id) FROM class_names WHERE label_id > own.label_id AND contains(own.name, name)) AS hidden_by
FROM class_names AS own
