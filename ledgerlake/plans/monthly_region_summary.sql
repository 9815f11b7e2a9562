-- Monthly totals and distinct buyers per trimmed, upper-cased region.
SELECT upper(trim(c.customer_region)) AS region,
    CAST(date_trunc('month', s.sale_date) AS DATE) AS sale_month,
    COUNT(*) AS sale_count, CAST(SUM(s.sale_amount) AS DECIMAL(20,2)) AS amount_total,
    COUNT(DISTINCT s.customer_id) AS distinct_customers
FROM shop_sales s JOIN customer_dim c ON s.customer_id = c.customer_id
GROUP BY 1, 2
