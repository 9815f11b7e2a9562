-- Latest version per sale: load time, then amount, then details text (NULLs lowest).
SELECT * FROM (SELECT DISTINCT * FROM shop_sales)
QUALIFY ROW_NUMBER() OVER (PARTITION BY sale_id
    ORDER BY loaded_at DESC NULLS LAST, sale_amount DESC NULLS LAST, sale_details DESC NULLS LAST,
             customer_id DESC NULLS LAST, product_id DESC NULLS LAST, sale_date DESC NULLS LAST,
             product_category DESC NULLS LAST, parent_sale_id DESC NULLS LAST) = 1
