-- Every sale's amount credited to the region and month of the original that its parents lead to.
WITH RECURSIVE sales AS (
    SELECT * FROM shop_sales
    QUALIFY ROW_NUMBER() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC) = 1
), credited(original, sale_id, sale_amount) AS (
    SELECT sale_id, sale_id, sale_amount FROM sales
    WHERE parent_sale_id IS NULL OR parent_sale_id NOT IN (SELECT sale_id FROM sales)
    UNION ALL
    SELECT c.original, s.sale_id, s.sale_amount
    FROM credited c JOIN sales s ON s.parent_sale_id = c.sale_id
), regions AS (
    SELECT customer_id, min(region) AS customer_region
    FROM (SELECT customer_id, upper(trim(customer_region, E' \t\n\x0B\f\r')) AS region FROM customer_dim)
    GROUP BY customer_id HAVING COUNT(DISTINCT region) = 1
)
SELECT r.customer_region, CAST(date_trunc('month', o.sale_date) AS DATE) AS sale_month,
    COUNT(DISTINCT c.original) AS original_count,
    COUNT(*) - COUNT(DISTINCT c.original) AS follow_up_count,
    SUM(CASE WHEN c.sale_id = c.original THEN c.sale_amount END) AS gross_amount,
    SUM(c.sale_amount) AS net_amount
FROM credited c JOIN sales o ON o.sale_id = c.original
LEFT JOIN regions r ON r.customer_id = o.customer_id
GROUP BY r.customer_region, sale_month
