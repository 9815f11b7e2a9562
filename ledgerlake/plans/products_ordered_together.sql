-- Pairs of products in the same order, with the share that chance would explain.
WITH docs AS (
    SELECT order_id, order_data AS d FROM order_documents WHERE json_valid(order_data)
), arrays AS (
    SELECT order_id, json_extract(d, '$.items[*]') AS items FROM docs
    WHERE json_type(d, '$.items') = 'ARRAY'
), held AS (
    SELECT DISTINCT order_id, json_extract_string(items[pos], '$.product') AS product
    FROM arrays, generate_series(1, len(items)) AS g(pos)
    WHERE json_type(items[pos], '$.product') = 'VARCHAR'
), counts AS (
    SELECT product, COUNT(*) AS orders FROM held GROUP BY product
)
SELECT a.product AS product_a, b.product AS product_b, COUNT(*) AS orders_together,
    any_value(ca.orders) AS orders_a, any_value(cb.orders) AS orders_b,
    COUNT(*) * (SELECT COUNT(DISTINCT order_id) FROM held)
        / (CAST(any_value(ca.orders) AS DOUBLE) * any_value(cb.orders)) AS lift
FROM held a JOIN held b ON b.order_id = a.order_id AND a.product < b.product
JOIN counts ca ON ca.product = a.product JOIN counts cb ON cb.product = b.product
GROUP BY a.product, b.product
