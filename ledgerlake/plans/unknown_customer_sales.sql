-- Sale rows with a NULL customer or one absent from the customer table.
SELECT sale_id, customer_id, sale_date, sale_amount,
    CASE WHEN customer_id IS NULL THEN 'null_customer' ELSE 'unknown_customer' END AS reason
FROM shop_sales s
WHERE customer_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM customer_dim c WHERE c.customer_id = s.customer_id)
