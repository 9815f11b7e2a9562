-- Customer ids held with more than one distinct (name, region).
SELECT customer_id, COUNT(*) AS variants
FROM (SELECT DISTINCT customer_id, customer_name, customer_region FROM customer_dim)
GROUP BY customer_id HAVING COUNT(*) > 1
