-- Totals of the latest message of each sale.
WITH fact AS (
WITH m AS (SELECT kafka_partition, kafka_offset, kafka_ts, value FROM sale_stream
           WHERE value IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT'),
counted AS (SELECT * FROM m WHERE CASE WHEN regexp_full_match(json_extract_string(value, '$.global_sale_id'), '[+-]?[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.global_sale_id') AS BIGINT) END IS NOT NULL),
t AS (SELECT kafka_ts, kafka_partition, kafka_offset,
       CASE WHEN regexp_full_match(json_extract_string(value, '$.global_sale_id'), '[+-]?[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.global_sale_id') AS BIGINT) END AS sale_id,
       CASE WHEN regexp_full_match(json_extract_string(value, '$.sale_customer_id'), '[+-]?[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.sale_customer_id') AS BIGINT) END AS customer_id,
       CASE WHEN regexp_full_match(json_extract_string(value, '$.sale_seller_id'), '[+-]?[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.sale_seller_id') AS BIGINT) END AS seller_id,
       CASE WHEN regexp_full_match(json_extract_string(value, '$.sale_product_id'), '[+-]?[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.sale_product_id') AS BIGINT) END AS product_id,
       json_extract_string(value, '$.store_name') AS store_name,
       json_extract_string(value, '$.store_city') AS store_city,
       CASE WHEN regexp_full_match(json_extract_string(value, '$.sale_date'), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(json_extract_string(value, '$.sale_date'), '%m/%d/%Y') AS DATE) END AS sale_date,
       CASE WHEN regexp_full_match(json_extract_string(value, '$.sale_quantity'), '[+-]?[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.sale_quantity') AS INTEGER) END AS sale_quantity,
       CASE WHEN regexp_full_match(json_extract_string(value, '$.sale_total_price'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(json_extract_string(value, '$.sale_total_price') AS DECIMAL(12,2)) END AS sale_total_price
      FROM counted)
SELECT sale_id, customer_id, seller_id, product_id, store_name, store_city, sale_date, sale_quantity, sale_total_price
FROM (SELECT *, row_number() OVER (PARTITION BY sale_id ORDER BY kafka_ts DESC, kafka_partition DESC, kafka_offset DESC) AS rn
      FROM t WHERE sale_id IS NOT NULL) r
WHERE rn = 1
),
g AS (
  SELECT 'month' AS report, strftime(sale_date, '%Y-%m') AS key_1, CAST(NULL AS VARCHAR) AS key_2, sale_quantity AS q, sale_total_price AS p FROM fact
  UNION ALL SELECT 'product', CAST(product_id AS VARCHAR), NULL, sale_quantity, sale_total_price FROM fact
  UNION ALL SELECT 'store', store_name, store_city, sale_quantity, sale_total_price FROM fact)
SELECT report, key_1, key_2, count(*) AS orders, CAST(sum(q) AS BIGINT) AS quantity, CAST(sum(p) AS DECIMAL(22,2)) AS revenue FROM g GROUP BY 1, 2, 3
