-- Customers of each first-purchase month who buy again in a later month.
WITH latest AS (
    SELECT customer_id, date_trunc('month', sale_date) AS month FROM shop_sales
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC) = 1
), bought AS (
    SELECT customer_id, month, min(month) OVER (PARTITION BY customer_id) AS cohort
    FROM latest WHERE customer_id IS NOT NULL AND month IS NOT NULL
), sizes AS (
    SELECT cohort, count(DISTINCT customer_id) AS cohort_size FROM bought GROUP BY cohort
)
SELECT CAST(cohort AS DATE) AS cohort_month,
    CAST(date_diff('month', cohort, month) AS INTEGER) AS months_since,
    cohort_size, count(DISTINCT customer_id) AS active_customers,
    count(DISTINCT customer_id) / cohort_size AS retention_rate
FROM bought JOIN sizes USING (cohort)
GROUP BY cohort, month, cohort_size
