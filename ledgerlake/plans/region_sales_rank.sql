-- Rank by amount within region, NULL amounts highest, ties share a rank.
SELECT s.sale_id, c.customer_region, s.sale_amount,
    CAST(RANK() OVER (PARTITION BY c.customer_region ORDER BY s.sale_amount DESC NULLS FIRST) AS INTEGER) AS sales_rank
FROM shop_sales s JOIN customer_dim c ON s.customer_id = c.customer_id
