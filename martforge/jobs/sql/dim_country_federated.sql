-- Country names of all four roles in both sources, numbered by name.
SELECT CAST(row_number() OVER (ORDER BY name) AS INTEGER) AS country_id, name AS country_name
FROM (SELECT DISTINCT name FROM (
  SELECT customer_country AS name FROM raw_data UNION ALL SELECT seller_country FROM raw_data
  UNION ALL SELECT store_country FROM raw_data UNION ALL SELECT supplier_country FROM raw_data
  UNION ALL SELECT customer_country FROM raw_data_ch UNION ALL SELECT seller_country FROM raw_data_ch
  UNION ALL SELECT store_country FROM raw_data_ch UNION ALL SELECT supplier_country FROM raw_data_ch) t
  WHERE name IS NOT NULL AND name <> '') d
