-- Sales report for January 2024: region running total and rank, month, customer label,
-- amount band, the customer's sorted categories in the period, key-sorted details JSON.
WITH period AS (
    SELECT * FROM shop_sales
    WHERE sale_date BETWEEN DATE '2024-01-01' AND DATE '2024-01-31'
), pairs AS (
    SELECT p.*, c.customer_name, c.customer_region
    FROM period p JOIN customer_dim c ON p.customer_id = c.customer_id
), cats AS (
    SELECT customer_id, list(product_category ORDER BY product_category) AS cats
    FROM period WHERE product_category IS NOT NULL GROUP BY customer_id
)
SELECT customer_name, customer_region, product_category, sale_date, sale_amount,
    CAST(SUM(sale_amount) OVER (PARTITION BY customer_region ORDER BY sale_date ASC NULLS LAST
        RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(20,2)) AS running_total,
    CAST(RANK() OVER (PARTITION BY customer_region ORDER BY sale_amount DESC NULLS FIRST) AS INTEGER) AS sales_rank,
    CAST(date_trunc('month', sale_date) AS DATE) AS sale_month,
    CASE WHEN customer_name IS NOT NULL AND customer_region IS NOT NULL
         THEN customer_name || ' - ' || customer_region END AS customer_info,
    CASE WHEN sale_amount > 200 THEN 'High' WHEN sale_amount BETWEEN 100 AND 200 THEN 'Medium'
         ELSE 'Low' END AS sale_category,
    COALESCE(cats.cats, []::VARCHAR[]) AS product_categories,
    CASE WHEN json_valid(sale_details) THEN '{' || array_to_string(list_transform(
        list_sort(json_keys(sale_details)),
        lambda k: to_json(k) || ':' || json_extract(sale_details, '$."' || k || '"')::VARCHAR), ',') || '}'
    END AS sale_details_json
FROM pairs LEFT JOIN cats USING (customer_id)
ORDER BY customer_region NULLS LAST, sale_date NULLS LAST
