-- Supplier dimension with its country name.
WITH country AS (
  SELECT CAST(row_number() OVER (ORDER BY name) AS INTEGER) AS country_id, name AS country_name
  FROM (SELECT DISTINCT name FROM (
    SELECT customer_country AS name FROM raw_data UNION ALL SELECT seller_country FROM raw_data
    UNION ALL SELECT store_country FROM raw_data UNION ALL SELECT supplier_country FROM raw_data) t
    WHERE name IS NOT NULL AND name <> '') d),
r AS (SELECT *, row_number() OVER (PARTITION BY supplier_name, supplier_city ORDER BY source_file, id) AS rn FROM raw_data)
SELECT CAST(row_number() OVER (ORDER BY supplier_name NULLS FIRST, supplier_city NULLS FIRST) AS INTEGER) AS supplier_id,
       supplier_name, supplier_city, country.country_id, country.country_name
FROM r LEFT JOIN country ON r.supplier_country = country.country_name WHERE rn = 1
