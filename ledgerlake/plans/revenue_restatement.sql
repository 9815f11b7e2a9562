-- For every pair of sale month and known month: the sales known by then, each with its last row.
WITH months AS (
    SELECT DISTINCT CAST(date_trunc('month', loaded_at) AS DATE) AS known_month FROM shop_sales
), known AS (
    SELECT m.known_month, s.* FROM months m
    JOIN shop_sales s ON date_trunc('month', s.loaded_at) <= m.known_month
    QUALIFY ROW_NUMBER() OVER (PARTITION BY m.known_month, s.sale_id
        ORDER BY loaded_at DESC, sale_amount DESC NULLS LAST, sale_details DESC NULLS LAST) = 1
), totals AS (
    SELECT CAST(date_trunc('month', sale_date) AS DATE) AS sale_month, known_month,
        COUNT(*) AS sale_count, SUM(sale_amount) AS amount_total
    FROM known GROUP BY ALL
), numbered AS (
    SELECT known_month, LAG(known_month) OVER (ORDER BY known_month) AS month_before FROM months
)
SELECT t.sale_month, t.known_month, t.sale_count, t.amount_total,
    COALESCE(t.amount_total, 0) - COALESCE(b.amount_total, 0) AS amount_change
FROM totals t JOIN numbered n ON n.known_month = t.known_month
LEFT JOIN totals b ON b.known_month = n.month_before AND b.sale_month IS NOT DISTINCT FROM t.sale_month
