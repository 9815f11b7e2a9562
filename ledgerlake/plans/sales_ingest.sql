-- Current sales: valid rows only, latest load per sale (then larger amount), with a
-- flag for customers present in the customer table.
WITH valid AS (
    SELECT DISTINCT * FROM shop_sales
    WHERE customer_id IS NOT NULL AND sale_date IS NOT NULL AND sale_amount IS NOT NULL
      AND (sale_details IS NULL OR json_valid(sale_details))
), latest AS (
    SELECT * FROM valid
    QUALIFY ROW_NUMBER() OVER (PARTITION BY sale_id
        ORDER BY loaded_at DESC, sale_amount DESC, sale_details DESC NULLS LAST,
                 customer_id DESC, product_id DESC NULLS LAST, sale_date DESC,
                 product_category DESC NULLS LAST, parent_sale_id DESC NULLS LAST) = 1
)
SELECT l.*, EXISTS (SELECT 1 FROM customer_dim c WHERE c.customer_id = l.customer_id) AS known_customer
FROM latest l
