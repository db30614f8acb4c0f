-- Distinct customers and rows per customer country.
SELECT customer_country, COUNT(DISTINCT sale_customer_id) AS customers, COUNT(*) AS rows
FROM raw_data GROUP BY customer_country
