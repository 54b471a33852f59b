SELECT path, entry.name, entry.value, fragment_id, extractor,
    count(DISTINCT fragment_id) OVER (PARTITION BY path, entry.name) AS num_fragments
FROM (SELECT *, unnest(features) AS entry, generate_subscripts(features, 1) AS place FROM feature_fragments)
WHERE entry.name IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY path, entry.name ORDER BY produced_at DESC NULLS LAST, fragment_id DESC, place DESC)
