-- Most recent sale per customer: date (NULLs last), then load time, then sale id.
SELECT customer_id, sale_id, sale_date, sale_amount, product_category, loaded_at
FROM (SELECT DISTINCT customer_id, sale_id, sale_date, sale_amount, product_category, loaded_at
      FROM shop_sales WHERE customer_id IS NOT NULL)
QUALIFY ROW_NUMBER() OVER (PARTITION BY customer_id
    ORDER BY sale_date DESC NULLS LAST, loaded_at DESC NULLS LAST, sale_id DESC,
             sale_amount DESC NULLS LAST, product_category DESC NULLS LAST) = 1
