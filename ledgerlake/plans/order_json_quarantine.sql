-- Unusable order documents with the first failing reason.
SELECT order_id, reason FROM (
    SELECT order_id,
        CASE WHEN order_data IS NULL THEN 'null_text'
             WHEN NOT json_valid(order_data) THEN 'invalid_json'
             WHEN json_type(order_data, '$.customer.name') IS DISTINCT FROM 'VARCHAR' THEN 'no_customer'
             WHEN json_type(order_data, '$.items') IS DISTINCT FROM 'ARRAY' THEN 'no_items'
        END AS reason
    FROM order_documents)
WHERE reason IS NOT NULL
