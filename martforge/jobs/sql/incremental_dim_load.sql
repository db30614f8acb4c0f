WITH names AS (
  SELECT 1 AS batch, * FROM raw_data_ch
  UNION ALL BY NAME SELECT 0 AS batch, * EXCLUDE (source_file) FROM raw_data
), keys AS (
  SELECT batch, 'dim_country' AS table_name, unnest([customer_country, seller_country, store_country, supplier_country]) AS key FROM names
  UNION ALL SELECT batch, 'dim_brand', product_brand FROM names
  UNION ALL SELECT batch, 'dim_category', product_category FROM names
  UNION ALL SELECT batch, 'dim_customer', sale_customer_id::VARCHAR FROM names
  UNION ALL SELECT batch, 'dim_seller', sale_seller_id::VARCHAR FROM names
  UNION ALL SELECT batch, 'dim_product', sale_product_id::VARCHAR FROM names
  UNION ALL SELECT batch, 'dim_store', store_name FROM names
  UNION ALL SELECT batch, 'dim_supplier', supplier_name FROM names
)
SELECT table_name, key FROM keys WHERE key <> '' GROUP BY table_name, key HAVING min(batch) = 1
UNION ALL
SELECT 'fact_sales', ((SELECT count(*) FROM raw_data) + row_number() OVER ())::VARCHAR FROM raw_data_ch
