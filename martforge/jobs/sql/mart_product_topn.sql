-- Top ten (product name, category) groups by revenue over both sources.
WITH u AS (SELECT 1 AS src, CAST(id AS BIGINT) AS raw_id, sale_customer_id, sale_product_id, CAST(sale_quantity AS BIGINT) AS sale_quantity, CAST(sale_total_price AS DOUBLE) AS sale_total_price, customer_first_name, customer_last_name, customer_email, customer_age, customer_country, pet_category, product_name, product_category, product_brand, CAST(product_price AS DOUBLE) AS product_price, CAST(product_rating AS DOUBLE) AS product_rating, CAST(product_reviews AS BIGINT) AS product_reviews, product_release_date, product_expiry_date, supplier_name, supplier_city, supplier_contact, supplier_email, supplier_phone, supplier_address, supplier_country, store_name, store_city, store_location, store_state, store_phone, store_email, store_country FROM raw_data_ch
  UNION ALL SELECT 2, CAST(id AS BIGINT), sale_customer_id, sale_product_id, CAST(sale_quantity AS BIGINT) AS sale_quantity, CAST(sale_total_price AS DOUBLE) AS sale_total_price, customer_first_name, customer_last_name, customer_email, customer_age, customer_country, pet_category, product_name, product_category, product_brand, CAST(product_price AS DOUBLE) AS product_price, CAST(product_rating AS DOUBLE) AS product_rating, CAST(product_reviews AS BIGINT) AS product_reviews, product_release_date, product_expiry_date, supplier_name, supplier_city, supplier_contact, supplier_email, supplier_phone, supplier_address, supplier_country, store_name, store_city, store_location, store_state, store_phone, store_email, store_country FROM raw_data),
p AS (SELECT sale_product_id AS product_id, product_name, product_category, product_brand, product_price,
         product_rating, product_reviews, supplier_name, supplier_city
  FROM (SELECT *, row_number() OVER (PARTITION BY sale_product_id ORDER BY src, raw_id, product_name NULLS FIRST, product_category NULLS FIRST, product_brand NULLS FIRST, product_price NULLS FIRST, product_rating NULLS FIRST, product_reviews NULLS FIRST, product_release_date NULLS FIRST, product_expiry_date NULLS FIRST, supplier_name NULLS FIRST, supplier_city NULLS FIRST) AS rn
        FROM u WHERE sale_product_id IS NOT NULL) r WHERE rn = 1),
f AS (SELECT u.sale_total_price, u.sale_quantity, p.product_name,
             CASE WHEN p.product_category <> '' THEN p.product_category END AS category,
             p.product_rating, p.product_reviews
      FROM u JOIN p ON u.sale_product_id = p.product_id),
g AS (SELECT product_name, category, SUM(sale_total_price) AS total_revenue,
             CAST(SUM(sale_quantity) AS INTEGER) AS total_quantity_sold, AVG(product_rating) AS avg_rating,
             CAST(AVG(product_reviews) AS DOUBLE) AS avg_reviews
      FROM f GROUP BY product_name, category)
SELECT *, CAST(row_number() OVER (ORDER BY total_revenue DESC NULLS LAST) AS INTEGER) AS product_rank
FROM g ORDER BY total_revenue DESC NULLS LAST LIMIT 10
