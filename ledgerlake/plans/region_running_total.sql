-- Running total per region over all dates (same-day rows share it, NULL dates last).
SELECT s.sale_id, c.customer_region, s.sale_date, s.sale_amount,
    CAST(SUM(s.sale_amount) OVER (PARTITION BY c.customer_region ORDER BY s.sale_date ASC NULLS LAST
        RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(20,2)) AS running_total
FROM shop_sales s JOIN customer_dim c ON s.customer_id = c.customer_id
