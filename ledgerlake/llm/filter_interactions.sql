-- Every document's failed filters, then every filter of every order against those before it.
WITH texts AS (
    SELECT doc_id, COALESCE(source, '') AS part, COALESCE(text, '') AS text,
        list_filter(regexp_split_to_array(COALESCE(text, ''), '[\x20\x09-\x0D]+'), lambda x: x <> '') AS words
    FROM documents
), failed AS (
    SELECT t.part, COALESCE(l.quality = 1, FALSE) AS good, COALESCE(l.toxic = 1, FALSE) AS toxic,
        concat(
            CASE WHEN len(words) < 50 THEN 'A' ELSE '' END,
            CASE WHEN 100 * len(list_distinct(words)) < 65 * len(words) THEN 'B' ELSE '' END,
            CASE WHEN 100 * length(regexp_replace(text, '[^A-Z]', '', 'g')) > 5 * length(text) THEN 'C' ELSE '' END,
            CASE WHEN regexp_matches(text, '[#$%&*|]') THEN 'D' ELSE '' END,
            CASE WHEN t.doc_id > min(t.doc_id) OVER (PARTITION BY text) THEN 'E' ELSE '' END
        ) AS letters
    FROM texts t LEFT JOIN labels l ON l.doc_id = t.doc_id
), letters AS (
    SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS x
), orders AS (
    SELECT concat(a.x, b.x, c.x, d.x, e.x) AS filter_order
    FROM letters a, letters b, letters c, letters d, letters e
    WHERE len(list_distinct([a.x, b.x, c.x, d.x, e.x])) = 5
), steps AS (
    SELECT filter_order, CAST(step AS INTEGER) AS step, filter_order[step] AS own,
        left(filter_order, step - 1) AS earlier
    FROM orders, generate_series(1, 5) AS g(step)
), judged AS (
    SELECT part, good, toxic, letters, filter_order, step, own, contains(letters, own) AS fails,
        length(translate(letters, earlier, '')) = length(letters) AS reached
    FROM failed, steps
), counted AS (
    SELECT part, filter_order, step, own,
        COUNT(*) FILTER (reached AND NOT fails) AS kept,
        COUNT(*) FILTER (reached AND fails) AS removed,
        COUNT(*) FILTER (fails AND NOT reached) AS redundant,
        COUNT(*) FILTER (letters = own) AS unique_fails,
        COUNT(*) FILTER (reached AND fails AND good) AS good_lost,
        COUNT(*) FILTER (reached AND fails AND toxic) AS toxic_lost
    FROM judged GROUP BY ALL
)
SELECT part, filter_order, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost,
    CAST(SUM(removed) OVER (PARTITION BY part, own) AS BIGINT) AS shapley
FROM counted
