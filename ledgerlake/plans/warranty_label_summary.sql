-- Sales count and amount per region and searched warranty label.
SELECT c.customer_region,
    CASE WHEN regexp_matches(s.sale_details, '"warranty": "1 year"') THEN '1 year warranty'
         WHEN regexp_matches(s.sale_details, '"warranty": "2 years"') THEN '2 years warranty'
    END AS warranty_info,
    COUNT(*) AS sale_count, CAST(SUM(s.sale_amount) AS DECIMAL(20,2)) AS amount_total
FROM shop_sales s JOIN customer_dim c ON s.customer_id = c.customer_id
GROUP BY 1, 2
