-- Per order (greatest valid document text): item count, price total, amount, agreement.
WITH docs AS (
    SELECT order_id, order_data AS d FROM order_documents WHERE json_valid(order_data)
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
), chosen AS (
    SELECT order_id, max(d) AS d FROM docs GROUP BY order_id
), priced AS (
    SELECT c.order_id, c.d,
        (SELECT CAST(SUM(CAST(ROUND(TRY_CAST(json_extract_string(e, '$.price') AS DECIMAL(38,6))) AS DECIMAL(38,0))) AS DECIMAL(38,0))
         FROM (SELECT unnest(json_extract(c.d, '$.items[*]')) AS e)
         WHERE json_type(e, '$.price') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')) AS items_total
    FROM chosen c
)
SELECT order_id,
    CAST(CASE WHEN json_type(d, '$.items') = 'ARRAY' THEN json_array_length(d, '$.items') ELSE 0 END AS INTEGER) AS item_count,
    CASE WHEN json_type(d, '$.items') = 'ARRAY' THEN items_total END AS items_total,
    CASE WHEN json_type(d, '$.order.amount') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
         THEN TRY_CAST(json_extract_string(d, '$.order.amount') AS DOUBLE) END AS order_amount,
    CAST(CASE WHEN json_type(d, '$.items') = 'ARRAY' THEN items_total END AS DOUBLE)
      = CASE WHEN json_type(d, '$.order.amount') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
             THEN TRY_CAST(json_extract_string(d, '$.order.amount') AS DOUBLE) END AS amount_matches
FROM priced
