-- Totals of both systems beside those of the first one, for groups in the second.
WITH s AS (
  SELECT 0 AS new, CASE WHEN regexp_full_match(sale_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(sale_date, '%m/%d/%Y') AS DATE) END AS d, sale_customer_id AS c, sale_product_id AS p, store_name, store_city, CAST(sale_total_price AS DOUBLE) AS price FROM raw_data
  UNION ALL SELECT 1, CASE WHEN regexp_full_match(sale_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(sale_date, '%m/%d/%Y') AS DATE) END, sale_customer_id, sale_product_id, store_name, store_city, sale_total_price FROM raw_data_ch),
g AS (
  SELECT 'month' AS report, strftime(d, '%Y-%m') AS key_1, CAST(NULL AS VARCHAR) AS key_2, new, price FROM s
  UNION ALL SELECT 'customer', CAST(c AS VARCHAR), NULL, new, price FROM s
  UNION ALL SELECT 'product', CAST(p AS VARCHAR), NULL, new, price FROM s
  UNION ALL SELECT 'store', store_name, store_city, new, price FROM s)
SELECT report, key_1, key_2, count(*) FILTER (new = 0) AS old_orders, count(*) AS new_orders,
       coalesce(sum(price) FILTER (new = 0), 0) AS old_revenue, coalesce(sum(price), 0) AS new_revenue
FROM g GROUP BY 1, 2, 3 HAVING max(new) = 1
