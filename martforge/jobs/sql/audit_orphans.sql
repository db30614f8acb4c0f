-- Non-null foreign keys of the batch star that find no parent row, per key.
WITH country AS (
  SELECT CAST(row_number() OVER (ORDER BY name) AS INTEGER) AS country_id, name AS country_name
  FROM (SELECT DISTINCT name FROM (
    SELECT customer_country AS name FROM raw_data UNION ALL SELECT seller_country FROM raw_data
    UNION ALL SELECT store_country FROM raw_data UNION ALL SELECT supplier_country FROM raw_data) t
    WHERE name IS NOT NULL AND name <> '') d),
category AS (
  SELECT CAST(row_number() OVER (ORDER BY name) AS INTEGER) AS category_id, name
  FROM (SELECT DISTINCT product_category AS name FROM raw_data WHERE product_category <> '') d),
brand AS (
  SELECT CAST(row_number() OVER (ORDER BY name) AS INTEGER) AS brand_id, name
  FROM (SELECT DISTINCT product_brand AS name FROM raw_data WHERE product_brand <> '') d),
store_first AS (
  SELECT *, row_number() OVER (PARTITION BY store_name, store_city ORDER BY source_file, id) AS rn FROM raw_data),
dim_store AS (
  SELECT CAST(row_number() OVER (ORDER BY store_name NULLS FIRST, store_city NULLS FIRST) AS INTEGER) AS store_id,
         store_name, store_city, country.country_id
  FROM store_first LEFT JOIN country ON store_first.store_country = country.country_name WHERE rn = 1),
supplier_first AS (
  SELECT *, row_number() OVER (PARTITION BY supplier_name, supplier_city ORDER BY source_file, id) AS rn FROM raw_data),
dim_supplier AS (
  SELECT CAST(row_number() OVER (ORDER BY supplier_name NULLS FIRST, supplier_city NULLS FIRST) AS INTEGER) AS supplier_id,
         supplier_name, supplier_city, country.country_id
  FROM supplier_first LEFT JOIN country ON supplier_first.supplier_country = country.country_name WHERE rn = 1),
customer_first AS (
  SELECT *, row_number() OVER (PARTITION BY sale_customer_id ORDER BY source_file, id) AS rn FROM raw_data),
dim_customer AS (
  SELECT sale_customer_id AS customer_id, country.country_id
  FROM customer_first LEFT JOIN country ON customer_first.customer_country = country.country_name WHERE rn = 1),
seller_first AS (
  SELECT *, row_number() OVER (PARTITION BY sale_seller_id ORDER BY source_file, id) AS rn FROM raw_data),
dim_seller AS (
  SELECT sale_seller_id AS seller_id, country.country_id
  FROM seller_first LEFT JOIN country ON seller_first.seller_country = country.country_name WHERE rn = 1),
product_first AS (
  SELECT *, row_number() OVER (PARTITION BY sale_product_id ORDER BY source_file, id) AS rn FROM raw_data),
dim_product AS (
  SELECT p.sale_product_id AS product_id, category.category_id, brand.brand_id, s.supplier_id
  FROM product_first p
  LEFT JOIN category ON p.product_category = category.name
  LEFT JOIN brand ON p.product_brand = brand.name
  LEFT JOIN dim_supplier s ON p.supplier_name = s.supplier_name
                          AND p.supplier_city IS NOT DISTINCT FROM s.supplier_city
  WHERE rn = 1),
fact_sales AS (
  SELECT r.sale_customer_id AS customer_id, r.sale_seller_id AS seller_id, r.sale_product_id AS product_id,
         dim_store.store_id
  FROM raw_data r LEFT JOIN dim_store
    ON r.store_name = dim_store.store_name AND r.store_city IS NOT DISTINCT FROM dim_store.store_city)
SELECT 'fact_sales' AS table_name, 'customer_id' AS column_name, count(*) AS orphans FROM fact_sales f
  WHERE customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_customer d WHERE d.customer_id = f.customer_id)
UNION ALL SELECT 'fact_sales', 'seller_id', count(*) FROM fact_sales f
  WHERE seller_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_seller d WHERE d.seller_id = f.seller_id)
UNION ALL SELECT 'fact_sales', 'product_id', count(*) FROM fact_sales f
  WHERE product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_product d WHERE d.product_id = f.product_id)
UNION ALL SELECT 'fact_sales', 'store_id', count(*) FROM fact_sales f
  WHERE store_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_store d WHERE d.store_id = f.store_id)
UNION ALL SELECT 'dim_product', 'category_id', count(*) FROM dim_product p
  WHERE category_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM category d WHERE d.category_id = p.category_id)
UNION ALL SELECT 'dim_product', 'brand_id', count(*) FROM dim_product p
  WHERE brand_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM brand d WHERE d.brand_id = p.brand_id)
UNION ALL SELECT 'dim_product', 'supplier_id', count(*) FROM dim_product p
  WHERE supplier_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_supplier d WHERE d.supplier_id = p.supplier_id)
UNION ALL SELECT 'dim_customer', 'country_id', count(*) FROM dim_customer c
  WHERE country_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM country d WHERE d.country_id = c.country_id)
UNION ALL SELECT 'dim_seller', 'country_id', count(*) FROM dim_seller c
  WHERE country_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM country d WHERE d.country_id = c.country_id)
UNION ALL SELECT 'dim_store', 'country_id', count(*) FROM dim_store c
  WHERE country_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM country d WHERE d.country_id = c.country_id)
UNION ALL SELECT 'dim_supplier', 'country_id', count(*) FROM dim_supplier c
  WHERE country_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM country d WHERE d.country_id = c.country_id)
