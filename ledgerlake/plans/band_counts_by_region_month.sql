-- Count and amount per region, month and amount band.
SELECT c.customer_region, CAST(date_trunc('month', s.sale_date) AS DATE) AS sale_month,
    CASE WHEN s.sale_amount > 200 THEN 'High' WHEN s.sale_amount BETWEEN 100 AND 200 THEN 'Medium'
         ELSE 'Low' END AS sale_category,
    COUNT(*) AS sale_count, CAST(SUM(s.sale_amount) AS DECIMAL(20,2)) AS amount_total
FROM shop_sales s JOIN customer_dim c ON s.customer_id = c.customer_id
GROUP BY 1, 2, 3
