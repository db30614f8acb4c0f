-- Keys over all files beside those that the earlier half of the files mentions.
WITH f AS (SELECT source_file, row_number() OVER (ORDER BY source_file) <= count(*) OVER () // 2 AS stays FROM (SELECT DISTINCT source_file FROM raw_data)),
r AS (SELECT * FROM raw_data JOIN f USING (source_file)),
k AS (
  SELECT 'dim_country' AS t, ROW(unnest([customer_country, seller_country, store_country, supplier_country]), '') AS k, stays FROM r
  UNION ALL SELECT 'dim_brand', ROW(product_brand, ''), stays FROM r
  UNION ALL SELECT 'dim_category', ROW(product_category, ''), stays FROM r
  UNION ALL SELECT 'dim_customer', ROW('id ' || coalesce(CAST(sale_customer_id AS VARCHAR), '-'), ''), stays FROM r
  UNION ALL SELECT 'dim_seller', ROW('id ' || coalesce(CAST(sale_seller_id AS VARCHAR), '-'), ''), stays FROM r
  UNION ALL SELECT 'dim_product', ROW('id ' || coalesce(CAST(sale_product_id AS VARCHAR), '-'), ''), stays FROM r
  UNION ALL SELECT 'dim_store', ROW(coalesce('=' || store_name, '-'), coalesce('=' || store_city, '-')), stays FROM r
  UNION ALL SELECT 'dim_supplier', ROW(coalesce('=' || supplier_name, '-'), coalesce('=' || supplier_city, '-')), stays FROM r),
c AS (
  SELECT t AS table_name, count(DISTINCT k) AS b, count(DISTINCT k) FILTER (stays) AS a FROM k WHERE k[1] <> '' GROUP BY 1
  UNION ALL SELECT 'fact_sales', count(*), count(*) FILTER (stays) FROM r)
SELECT table_name, b AS rows_before, b - a AS rows_removed, a AS rows_after FROM c
