-- Top of each sale's parent chain, links followed, and whether the top's parent is absent.
WITH RECURSIVE links AS (
    SELECT DISTINCT sale_id, parent_sale_id FROM shop_sales WHERE parent_sale_id IS NOT NULL
), parents AS (
    SELECT sale_id, COUNT(*) AS n, min(parent_sale_id) AS parent FROM links GROUP BY sale_id
), nodes AS (
    SELECT DISTINCT sale_id FROM shop_sales
), walk(start, cur, depth) AS (
    SELECT sale_id, sale_id, 0 FROM nodes
    UNION ALL
    SELECT w.start, p.parent, w.depth + 1
    FROM walk w JOIN parents p ON p.sale_id = w.cur
    WHERE p.n = 1 AND p.parent IN (SELECT sale_id FROM nodes)
      AND w.depth <= (SELECT COUNT(*) FROM nodes)
), last AS (
    SELECT start, arg_max(cur, depth) AS cur, max(depth) AS depth FROM walk GROUP BY start
)
SELECT l.start AS sale_id,
    CASE WHEN ok THEN l.cur END AS root_sale_id,
    CASE WHEN ok THEN CAST(l.depth AS INTEGER) END AS depth,
    CASE WHEN ok THEN p.sale_id IS NOT NULL END AS orphan
FROM (SELECT l.*, (l.depth <= (SELECT COUNT(*) FROM nodes)) AND COALESCE(p.n, 1) = 1 AS ok
      FROM last l LEFT JOIN parents p ON p.sale_id = l.cur) l
LEFT JOIN parents p ON p.sale_id = l.cur
