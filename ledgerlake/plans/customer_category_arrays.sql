-- Per customer with sales in Q1 2024: sorted categories with duplicates, and row count.
SELECT customer_id,
    COALESCE(list(product_category ORDER BY product_category) FILTER (WHERE product_category IS NOT NULL),
             []::VARCHAR[]) AS product_categories,
    COUNT(*) AS sale_count
FROM shop_sales
WHERE customer_id IS NOT NULL AND sale_date BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'
GROUP BY customer_id
