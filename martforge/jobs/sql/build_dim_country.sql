-- Distinct usable names numbered 1..n in binary order.
SELECT CAST(row_number() OVER (ORDER BY name) AS INTEGER) AS country_id, name AS country_name
FROM (SELECT DISTINCT name FROM (SELECT customer_country AS name FROM raw_data UNION ALL SELECT seller_country FROM raw_data UNION ALL SELECT store_country FROM raw_data UNION ALL SELECT supplier_country FROM raw_data) t WHERE name IS NOT NULL AND name <> '') d
