-- Top five (supplier name, country) groups by revenue over both sources, through products.
WITH u AS (SELECT 1 AS src, CAST(id AS BIGINT) AS raw_id, sale_customer_id, sale_product_id, CAST(sale_quantity AS BIGINT) AS sale_quantity, CAST(sale_total_price AS DOUBLE) AS sale_total_price, customer_first_name, customer_last_name, customer_email, customer_age, customer_country, pet_category, product_name, product_category, product_brand, CAST(product_price AS DOUBLE) AS product_price, CAST(product_rating AS DOUBLE) AS product_rating, CAST(product_reviews AS BIGINT) AS product_reviews, product_release_date, product_expiry_date, supplier_name, supplier_city, supplier_contact, supplier_email, supplier_phone, supplier_address, supplier_country, store_name, store_city, store_location, store_state, store_phone, store_email, store_country FROM raw_data_ch
  UNION ALL SELECT 2, CAST(id AS BIGINT), sale_customer_id, sale_product_id, CAST(sale_quantity AS BIGINT) AS sale_quantity, CAST(sale_total_price AS DOUBLE) AS sale_total_price, customer_first_name, customer_last_name, customer_email, customer_age, customer_country, pet_category, product_name, product_category, product_brand, CAST(product_price AS DOUBLE) AS product_price, CAST(product_rating AS DOUBLE) AS product_rating, CAST(product_reviews AS BIGINT) AS product_reviews, product_release_date, product_expiry_date, supplier_name, supplier_city, supplier_contact, supplier_email, supplier_phone, supplier_address, supplier_country, store_name, store_city, store_location, store_state, store_phone, store_email, store_country FROM raw_data),
p AS (SELECT sale_product_id AS product_id, product_name, product_category, product_brand, product_price,
         product_rating, product_reviews, supplier_name, supplier_city
  FROM (SELECT *, row_number() OVER (PARTITION BY sale_product_id ORDER BY src, raw_id, product_name NULLS FIRST, product_category NULLS FIRST, product_brand NULLS FIRST, product_price NULLS FIRST, product_rating NULLS FIRST, product_reviews NULLS FIRST, product_release_date NULLS FIRST, product_expiry_date NULLS FIRST, supplier_name NULLS FIRST, supplier_city NULLS FIRST) AS rn
        FROM u WHERE sale_product_id IS NOT NULL) r WHERE rn = 1),
s AS (SELECT supplier_name, supplier_city, CASE WHEN supplier_country <> '' THEN supplier_country END AS country
      FROM (SELECT *, row_number() OVER (PARTITION BY supplier_name, supplier_city ORDER BY src, raw_id, supplier_contact NULLS FIRST, supplier_email NULLS FIRST, supplier_phone NULLS FIRST, supplier_address NULLS FIRST, supplier_country NULLS FIRST) AS rn
            FROM u WHERE supplier_name IS NOT NULL AND supplier_name <> '') r WHERE rn = 1),
g AS (SELECT s.supplier_name, s.country, SUM(u.sale_total_price) AS total_revenue,
             CAST(SUM(u.sale_quantity) AS INTEGER) AS total_products_sold, AVG(p.product_price) AS avg_product_price
      FROM u JOIN p ON u.sale_product_id = p.product_id
             JOIN s ON p.supplier_name = s.supplier_name AND p.supplier_city = s.supplier_city
      GROUP BY s.supplier_name, s.country)
SELECT *, CAST(row_number() OVER (ORDER BY total_revenue DESC NULLS LAST) AS INTEGER) AS supplier_rank
FROM g ORDER BY total_revenue DESC NULLS LAST LIMIT 5
