-- Row count of the raw table and of each star table; the fact keeps every raw row.
SELECT 'raw_data' AS table_name, COUNT(*) AS row_count FROM raw_data
UNION ALL SELECT 'dim_country', COUNT(DISTINCT name) FROM (
  SELECT customer_country AS name FROM raw_data UNION ALL SELECT seller_country FROM raw_data
  UNION ALL SELECT store_country FROM raw_data UNION ALL SELECT supplier_country FROM raw_data) t WHERE name <> ''
UNION ALL SELECT 'dim_brand', COUNT(DISTINCT product_brand) FILTER (WHERE product_brand <> '') FROM raw_data
UNION ALL SELECT 'dim_category', COUNT(DISTINCT product_category) FILTER (WHERE product_category <> '') FROM raw_data
UNION ALL SELECT 'dim_customer', COUNT(*) FROM (SELECT DISTINCT sale_customer_id FROM raw_data) d
UNION ALL SELECT 'dim_seller', COUNT(*) FROM (SELECT DISTINCT sale_seller_id FROM raw_data) d
UNION ALL SELECT 'dim_product', COUNT(*) FROM (SELECT DISTINCT sale_product_id FROM raw_data) d
UNION ALL SELECT 'dim_store', COUNT(*) FROM (SELECT DISTINCT store_name, store_city FROM raw_data) d
UNION ALL SELECT 'dim_supplier', COUNT(*) FROM (SELECT DISTINCT supplier_name, supplier_city FROM raw_data) d
UNION ALL SELECT 'fact_sales', COUNT(*) FROM raw_data
