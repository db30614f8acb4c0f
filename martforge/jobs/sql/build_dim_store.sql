-- One row per (store_name, store_city), numbered by key with nulls first.
WITH country AS (
  SELECT CAST(row_number() OVER (ORDER BY name) AS INTEGER) AS country_id, name AS country_name
  FROM (SELECT DISTINCT name FROM (
    SELECT customer_country AS name FROM raw_data UNION ALL SELECT seller_country FROM raw_data
    UNION ALL SELECT store_country FROM raw_data UNION ALL SELECT supplier_country FROM raw_data) t
    WHERE name IS NOT NULL AND name <> '') d),
r AS (SELECT *, row_number() OVER (PARTITION BY store_name, store_city ORDER BY source_file, id) AS rn
      FROM raw_data)
SELECT CAST(row_number() OVER (ORDER BY store_name NULLS FIRST, store_city NULLS FIRST) AS INTEGER) AS store_id,
       store_name, store_location, store_city, store_state, store_phone, store_email, country.country_id
FROM r LEFT JOIN country ON r.store_country = country.country_name
WHERE rn = 1
