-- Top ten customers by spend over both sources, by name and country.
WITH u AS (SELECT 1 AS src, CAST(id AS BIGINT) AS raw_id, sale_customer_id, sale_product_id, CAST(sale_quantity AS BIGINT) AS sale_quantity, CAST(sale_total_price AS DOUBLE) AS sale_total_price, customer_first_name, customer_last_name, customer_email, customer_age, customer_country, pet_category, product_name, product_category, product_brand, CAST(product_price AS DOUBLE) AS product_price, CAST(product_rating AS DOUBLE) AS product_rating, CAST(product_reviews AS BIGINT) AS product_reviews, product_release_date, product_expiry_date, supplier_name, supplier_city, supplier_contact, supplier_email, supplier_phone, supplier_address, supplier_country, store_name, store_city, store_location, store_state, store_phone, store_email, store_country FROM raw_data_ch
  UNION ALL SELECT 2, CAST(id AS BIGINT), sale_customer_id, sale_product_id, CAST(sale_quantity AS BIGINT) AS sale_quantity, CAST(sale_total_price AS DOUBLE) AS sale_total_price, customer_first_name, customer_last_name, customer_email, customer_age, customer_country, pet_category, product_name, product_category, product_brand, CAST(product_price AS DOUBLE) AS product_price, CAST(product_rating AS DOUBLE) AS product_rating, CAST(product_reviews AS BIGINT) AS product_reviews, product_release_date, product_expiry_date, supplier_name, supplier_city, supplier_contact, supplier_email, supplier_phone, supplier_address, supplier_country, store_name, store_city, store_location, store_state, store_phone, store_email, store_country FROM raw_data),
c AS (SELECT sale_customer_id AS customer_id, customer_first_name, customer_last_name,
             CASE WHEN customer_country <> '' THEN customer_country END AS country
      FROM (SELECT *, row_number() OVER (PARTITION BY sale_customer_id ORDER BY src, raw_id, customer_first_name NULLS FIRST, customer_last_name NULLS FIRST, customer_email NULLS FIRST, customer_age NULLS FIRST, customer_country NULLS FIRST, pet_category NULLS FIRST) AS rn
            FROM u WHERE sale_customer_id IS NOT NULL) r WHERE rn = 1),
g AS (SELECT c.customer_first_name, c.customer_last_name, c.country, SUM(u.sale_total_price) AS total_spent,
             CAST(COUNT(*) AS INTEGER) AS total_orders, AVG(u.sale_total_price) AS avg_check
      FROM u JOIN c ON u.sale_customer_id = c.customer_id GROUP BY c.customer_first_name, c.customer_last_name, c.country)
SELECT customer_first_name || ' ' || customer_last_name AS customer_name, country, total_spent, total_orders, avg_check,
       CAST(row_number() OVER (ORDER BY total_spent DESC NULLS LAST) AS INTEGER) AS customer_rank
FROM g ORDER BY total_spent DESC NULLS LAST LIMIT 10
