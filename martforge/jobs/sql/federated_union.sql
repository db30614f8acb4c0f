WITH sales AS (
  SELECT 1 AS src, NULL AS source_file, id, sale_customer_id, sale_product_id, sale_quantity, sale_total_price::DOUBLE AS price, sale_date, store_name, store_city FROM raw_data_ch
  UNION ALL
  SELECT 2, source_file, id, sale_customer_id, sale_product_id, sale_quantity, sale_total_price::DOUBLE, sale_date, store_name, store_city FROM raw_data
)
SELECT row_number() OVER (ORDER BY src, id, source_file) AS sale_id, src, CASE src WHEN 1 THEN 'clickhouse' ELSE 'postgresql' END AS source_system, id::BIGINT AS raw_id,
       sale_customer_id::BIGINT AS sale_customer_id, sale_product_id::BIGINT AS sale_product_id, sale_quantity::BIGINT AS sale_quantity, price AS sale_total_price,
       CASE WHEN regexp_full_match(sale_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(sale_date, '%m/%d/%Y')::DATE END AS sale_date, store_name, store_city
FROM sales
