-- Items of distinct orders per customer name and order month.
WITH docs AS (
    SELECT order_id, order_data AS d FROM (SELECT DISTINCT * FROM order_documents) WHERE json_valid(order_data)
), arrays AS (
    SELECT order_id, d, json_extract(d, '$.items[*]') AS items FROM docs
    WHERE json_type(d, '$.items') = 'ARRAY'
), items AS (
    SELECT order_id, CAST(pos - 1 AS INTEGER) AS item_pos,
        CASE WHEN json_type(d, '$.customer.name') = 'VARCHAR'
             THEN json_extract_string(d, '$.customer.name') END AS customer_name,
        CASE WHEN json_type(items[pos], '$.product') = 'VARCHAR'
             THEN json_extract_string(items[pos], '$.product') END AS product,
        CAST(ROUND(CASE WHEN json_type(items[pos], '$.price') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
             THEN TRY_CAST(json_extract_string(items[pos], '$.price') AS DECIMAL(38,6)) END) AS DECIMAL(38,0)) AS price
    FROM arrays, generate_series(1, len(items)) AS g(pos)
)
SELECT customer_name, CAST(date_trunc('month', order_date) AS DATE) AS order_month,
    count(*) AS item_count, CAST(sum(price) AS DECIMAL(38,0)) AS price_total
FROM items LEFT JOIN order_dates USING (order_id)
GROUP BY ALL
