-- Every covered sale joined with every month end that its warranty covers.
WITH latest AS (
    SELECT *, year(sale_date) * 12 + month(sale_date) - 1 AS begin_month FROM shop_sales
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC) = 1
), warranties AS (
    SELECT customer_id, sale_amount, begin_month,
        CASE WHEN json_valid(sale_details) AND json_type(sale_details, '$.warranty') = 'VARCHAR'
             THEN json_extract_string(sale_details, '$.warranty') END AS warranty
    FROM latest WHERE sale_date IS NOT NULL
), covered AS (
    SELECT *, CASE WHEN warranty = 'lifetime' THEN 1000000
        WHEN regexp_full_match(warranty, '[0-9]+ months?') THEN CAST(split_part(warranty, ' ', 1) AS BIGINT)
        WHEN regexp_full_match(warranty, '[0-9]+ years?') THEN 12 * CAST(split_part(warranty, ' ', 1) AS BIGINT)
        END AS months
    FROM warranties
), regions AS (
    SELECT customer_id, min(region) AS customer_region
    FROM (SELECT customer_id, upper(trim(customer_region, E' \t\n\x0B\f\r')) AS region FROM customer_dim)
    GROUP BY customer_id HAVING count(DISTINCT region) = 1
), months AS (
    SELECT unnest(range(min(begin_month), max(begin_month) + 1)) AS month FROM latest
)
SELECT r.customer_region, last_day(make_date(m.month // 12, m.month % 12 + 1, 1)) AS month_end,
    count(*) AS sale_count, sum(c.sale_amount) AS amount_total
FROM covered c
JOIN months m ON m.month >= c.begin_month AND m.month < c.begin_month + c.months
LEFT JOIN regions r ON r.customer_id = c.customer_id
GROUP BY r.customer_region, m.month
