-- One fact row per raw row, numbered in raw order; store matched by name alone.
WITH store AS (
  SELECT CAST(row_number() OVER (ORDER BY store_name) AS INTEGER) AS store_id, store_name
  FROM (SELECT DISTINCT store_name FROM raw_data WHERE store_name <> '') d)
SELECT row_number() OVER (ORDER BY r.source_file, r.id) AS sale_id, CAST(r.id AS BIGINT) AS source_id,
       r.sale_customer_id AS customer_id, r.sale_seller_id AS seller_id, r.sale_product_id AS product_id,
       store.store_id,
       CASE WHEN regexp_full_match(r.sale_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(r.sale_date, '%m/%d/%Y') AS DATE) END AS sale_date,
       r.sale_quantity, r.sale_total_price
FROM raw_data r LEFT JOIN store ON r.store_name = store.store_name
