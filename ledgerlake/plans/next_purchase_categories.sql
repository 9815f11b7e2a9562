-- Pairs of categories bought on a customer's successive days of purchase.
WITH latest AS (
    SELECT * FROM shop_sales
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC) = 1
), bought AS (
    SELECT DISTINCT customer_id, sale_date,
        lower(trim(product_category, E' \t\n\x0B\f\r')) AS category
    FROM latest
    WHERE customer_id IS NOT NULL AND sale_date IS NOT NULL AND product_category IS NOT NULL
), steps AS (
    SELECT customer_id, sale_date, lead(sale_date) OVER (PARTITION BY customer_id ORDER BY sale_date) AS next_date
    FROM (SELECT DISTINCT customer_id, sale_date FROM bought)
), starts AS (
    SELECT category, count(*) AS n
    FROM bought JOIN steps USING (customer_id, sale_date) WHERE next_date IS NOT NULL GROUP BY category
)
SELECT a.category, b.category AS next_category, count(*) AS step_count,
    count(DISTINCT a.customer_id) AS customer_count, count(*) / any_value(starts.n) AS share
FROM steps s
JOIN bought a ON a.customer_id = s.customer_id AND a.sale_date = s.sale_date
JOIN bought b ON b.customer_id = s.customer_id AND b.sale_date = s.next_date
JOIN starts ON starts.category = a.category
GROUP BY a.category, b.category
