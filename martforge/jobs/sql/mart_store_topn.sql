-- Top five stores by revenue over both sources.
WITH u AS (SELECT 1 AS src, CAST(id AS BIGINT) AS raw_id, sale_customer_id, sale_product_id, CAST(sale_quantity AS BIGINT) AS sale_quantity, CAST(sale_total_price AS DOUBLE) AS sale_total_price, customer_first_name, customer_last_name, customer_email, customer_age, customer_country, pet_category, product_name, product_category, product_brand, CAST(product_price AS DOUBLE) AS product_price, CAST(product_rating AS DOUBLE) AS product_rating, CAST(product_reviews AS BIGINT) AS product_reviews, product_release_date, product_expiry_date, supplier_name, supplier_city, supplier_contact, supplier_email, supplier_phone, supplier_address, supplier_country, store_name, store_city, store_location, store_state, store_phone, store_email, store_country FROM raw_data_ch
  UNION ALL SELECT 2, CAST(id AS BIGINT), sale_customer_id, sale_product_id, CAST(sale_quantity AS BIGINT) AS sale_quantity, CAST(sale_total_price AS DOUBLE) AS sale_total_price, customer_first_name, customer_last_name, customer_email, customer_age, customer_country, pet_category, product_name, product_category, product_brand, CAST(product_price AS DOUBLE) AS product_price, CAST(product_rating AS DOUBLE) AS product_rating, CAST(product_reviews AS BIGINT) AS product_reviews, product_release_date, product_expiry_date, supplier_name, supplier_city, supplier_contact, supplier_email, supplier_phone, supplier_address, supplier_country, store_name, store_city, store_location, store_state, store_phone, store_email, store_country FROM raw_data),
s AS (SELECT store_name, store_city, CASE WHEN store_country <> '' THEN store_country END AS country
      FROM (SELECT *, row_number() OVER (PARTITION BY store_name, store_city ORDER BY src, raw_id, store_location NULLS FIRST, store_state NULLS FIRST, store_phone NULLS FIRST, store_email NULLS FIRST, store_country NULLS FIRST) AS rn
            FROM u) r WHERE rn = 1),
g AS (SELECT s.store_name, s.store_city AS city, s.country, SUM(u.sale_total_price) AS total_revenue,
             CAST(COUNT(*) AS INTEGER) AS total_orders, AVG(u.sale_total_price) AS avg_check
      FROM u JOIN s ON u.store_name = s.store_name AND u.store_city = s.store_city
      GROUP BY s.store_name, s.store_city, s.country)
SELECT *, CAST(row_number() OVER (ORDER BY total_revenue DESC NULLS LAST) AS INTEGER) AS store_rank
FROM g ORDER BY total_revenue DESC NULLS LAST LIMIT 5
