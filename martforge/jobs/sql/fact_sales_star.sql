-- One fact row per raw row; store matched on name and null-safe city.
WITH store AS (
  SELECT CAST(row_number() OVER (ORDER BY store_name NULLS FIRST, store_city NULLS FIRST) AS INTEGER) AS store_id,
         store_name, store_city, store_state, store_country
  FROM (SELECT *, row_number() OVER (PARTITION BY store_name, store_city ORDER BY source_file, id) AS rn
        FROM raw_data) r WHERE rn = 1)
SELECT r.id AS sale_id, sale_customer_id AS customer_id, sale_seller_id AS seller_id,
       sale_product_id AS product_id, store.store_id, CASE WHEN regexp_full_match(r.sale_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(r.sale_date, '%m/%d/%Y') AS DATE) END AS sale_date,
       sale_quantity, sale_total_price
FROM raw_data r LEFT JOIN store
  ON r.store_name = store.store_name AND r.store_city IS NOT DISTINCT FROM store.store_city
