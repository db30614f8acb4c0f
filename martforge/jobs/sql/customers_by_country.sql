-- Buying customers, sales and revenue per customer country of the star.
WITH c AS (SELECT sale_customer_id AS customer_id,
                  CASE WHEN customer_country <> '' THEN customer_country END AS country_name
           FROM (SELECT *, row_number() OVER (PARTITION BY sale_customer_id ORDER BY source_file, id) AS rn
                 FROM raw_data) r WHERE rn = 1)
SELECT c.country_name, COUNT(DISTINCT f.sale_customer_id) AS customers, COUNT(*) AS sales,
       SUM(f.sale_total_price) AS revenue
FROM raw_data f LEFT JOIN c ON f.sale_customer_id = c.customer_id
GROUP BY c.country_name
