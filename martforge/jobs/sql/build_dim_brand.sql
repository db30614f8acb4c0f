-- Distinct usable names numbered 1..n in binary order.
SELECT CAST(row_number() OVER (ORDER BY name) AS INTEGER) AS brand_id, name AS brand_name
FROM (SELECT DISTINCT name FROM (SELECT product_brand AS name FROM raw_data) t WHERE name IS NOT NULL AND name <> '') d
