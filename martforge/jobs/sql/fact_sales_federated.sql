WITH sales AS (
  SELECT 1 AS src, NULL AS source_file, id, sale_customer_id, sale_seller_id, sale_product_id, store_name, store_city, sale_date, sale_quantity, sale_total_price::DOUBLE AS price FROM raw_data_ch
  UNION ALL
  SELECT 2, source_file, id, sale_customer_id, sale_seller_id, sale_product_id, store_name, store_city, sale_date, sale_quantity, sale_total_price::DOUBLE FROM raw_data
), stores AS (
  SELECT store_name, store_city, row_number() OVER (ORDER BY store_name NULLS FIRST, store_city NULLS FIRST)::INTEGER AS store_id
  FROM (SELECT DISTINCT store_name, store_city FROM sales)
)
SELECT row_number() OVER (ORDER BY src, id, source_file) AS sale_id,
       sale_customer_id::BIGINT AS customer_id, sale_seller_id::BIGINT AS seller_id, sale_product_id::BIGINT AS product_id, store_id,
       CASE WHEN regexp_full_match(sale_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(sale_date, '%m/%d/%Y')::DATE END AS sale_date,
       sale_quantity::BIGINT AS sale_quantity, price AS sale_total_price,
       CASE src WHEN 1 THEN 'clickhouse' ELSE 'postgresql' END AS source_system
FROM sales LEFT JOIN stores USING (store_name, store_city)
