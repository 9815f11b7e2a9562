-- Customer name and amount of valid documents whose amount (number or numeric string)
-- exceeds 100.
WITH docs AS (
    SELECT order_data AS d FROM order_documents WHERE json_valid(order_data)
), typed AS (
    SELECT CASE WHEN json_type(d, '$.customer.name') = 'VARCHAR'
                THEN json_extract_string(d, '$.customer.name') END AS customer_name,
        CASE WHEN json_type(d, '$.order.amount') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
             THEN TRY_CAST(json_extract_string(d, '$.order.amount') AS DOUBLE) END AS order_amount
    FROM docs
)
SELECT * FROM typed WHERE order_amount > 100
