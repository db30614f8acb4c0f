-- Customers ranked by spend with the number of buying customers in their country.
WITH c AS (SELECT sale_customer_id AS customer_id, customer_first_name, customer_last_name, customer_email, customer_age,
                  CASE WHEN customer_country <> '' THEN customer_country END AS country_name
           FROM (SELECT *, row_number() OVER (PARTITION BY sale_customer_id ORDER BY source_file, id) AS rn
                 FROM raw_data) r WHERE rn = 1),
f AS (SELECT r.sale_customer_id AS customer_id, r.id AS sale_id, r.sale_total_price, c.customer_first_name,
             c.customer_last_name, c.customer_email, c.customer_age, c.country_name
      FROM raw_data r LEFT JOIN c ON r.sale_customer_id = c.customer_id),
g AS (SELECT customer_id, customer_first_name, customer_last_name, customer_email, country_name, customer_age,
             SUM(sale_total_price) AS spend, COUNT(sale_id) AS total_orders, COUNT(sale_total_price) AS n
      FROM f GROUP BY customer_id, customer_first_name, customer_last_name, customer_email, country_name, customer_age),
k AS (SELECT country_name, COUNT(DISTINCT customer_id) AS customers_in_country
      FROM f WHERE country_name IS NOT NULL GROUP BY country_name)
SELECT g.customer_id, g.customer_first_name, g.customer_last_name, g.country_name, g.customer_age,
       CAST(round(spend, 2) AS DOUBLE) AS total_spend, total_orders,
       CASE WHEN n > 0 THEN CAST((2 * CAST(spend * 100 AS HUGEINT) + n) // (2 * n) AS DOUBLE) / 100 END AS avg_check,
       CAST(row_number() OVER (ORDER BY spend DESC NULLS LAST, g.customer_id NULLS FIRST,
            customer_first_name NULLS FIRST, customer_last_name NULLS FIRST, customer_email NULLS FIRST,
            g.country_name NULLS FIRST, customer_age NULLS FIRST) AS INTEGER) AS rank_by_spend,
       k.customers_in_country
FROM g LEFT JOIN k ON g.country_name = k.country_name
