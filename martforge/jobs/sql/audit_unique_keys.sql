-- Declared keys of the batch star that hold a value more than once.
WITH country AS (
  SELECT row_number() OVER (ORDER BY name) AS id, name
  FROM (SELECT DISTINCT name FROM (
    SELECT customer_country AS name FROM raw_data UNION ALL SELECT seller_country FROM raw_data
    UNION ALL SELECT store_country FROM raw_data UNION ALL SELECT supplier_country FROM raw_data) t
    WHERE name IS NOT NULL AND name <> '') d),
brand AS (
  SELECT row_number() OVER (ORDER BY name) AS id, name
  FROM (SELECT DISTINCT product_brand AS name FROM raw_data WHERE product_brand <> '') d),
category AS (
  SELECT row_number() OVER (ORDER BY name) AS id, name
  FROM (SELECT DISTINCT product_category AS name FROM raw_data WHERE product_category <> '') d),
keys AS (
  SELECT 'dim_customer' AS t, 'customer_id' AS c, CAST(sale_customer_id AS VARCHAR) AS v
  FROM (SELECT sale_customer_id, row_number() OVER (PARTITION BY sale_customer_id ORDER BY source_file, id) AS rn
        FROM raw_data) r WHERE rn = 1
  UNION ALL
  SELECT 'dim_seller', 'seller_id', CAST(sale_seller_id AS VARCHAR)
  FROM (SELECT sale_seller_id, row_number() OVER (PARTITION BY sale_seller_id ORDER BY source_file, id) AS rn
        FROM raw_data) r WHERE rn = 1
  UNION ALL
  SELECT 'dim_product', 'product_id', CAST(sale_product_id AS VARCHAR)
  FROM (SELECT sale_product_id, row_number() OVER (PARTITION BY sale_product_id ORDER BY source_file, id) AS rn
        FROM raw_data) r WHERE rn = 1
  UNION ALL
  SELECT 'dim_store', 'store_id',
         CAST(row_number() OVER (ORDER BY store_name NULLS FIRST, store_city NULLS FIRST) AS VARCHAR)
  FROM (SELECT DISTINCT store_name, store_city FROM raw_data) d
  UNION ALL
  SELECT 'dim_supplier', 'supplier_id',
         CAST(row_number() OVER (ORDER BY supplier_name NULLS FIRST, supplier_city NULLS FIRST) AS VARCHAR)
  FROM (SELECT DISTINCT supplier_name, supplier_city FROM raw_data) d
  UNION ALL SELECT 'dim_country', 'country_id', CAST(id AS VARCHAR) FROM country
  UNION ALL SELECT 'dim_country', 'country_name', name FROM country
  UNION ALL SELECT 'dim_brand', 'brand_id', CAST(id AS VARCHAR) FROM brand
  UNION ALL SELECT 'dim_brand', 'brand_name', name FROM brand
  UNION ALL SELECT 'dim_category', 'category_id', CAST(id AS VARCHAR) FROM category
  UNION ALL SELECT 'dim_category', 'category_name', name FROM category
  UNION ALL SELECT 'fact_sales', 'sale_id', CAST(id AS VARCHAR) FROM raw_data)
SELECT t AS table_name, c AS column_name, v AS key_value, count(*) AS occurrences
FROM keys GROUP BY t, c, v HAVING count(*) > 1
