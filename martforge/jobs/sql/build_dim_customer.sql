-- One row per customer id (null included) from its first raw row.
WITH country AS (
  SELECT CAST(row_number() OVER (ORDER BY name) AS INTEGER) AS country_id, name AS country_name
  FROM (SELECT DISTINCT name FROM (
    SELECT customer_country AS name FROM raw_data UNION ALL SELECT seller_country FROM raw_data
    UNION ALL SELECT store_country FROM raw_data UNION ALL SELECT supplier_country FROM raw_data) t
    WHERE name IS NOT NULL AND name <> '') d),
r AS (SELECT *, row_number() OVER (PARTITION BY sale_customer_id ORDER BY source_file, id) AS rn FROM raw_data)
SELECT r.sale_customer_id AS customer_id, customer_first_name, customer_last_name, customer_age,
       customer_email, customer_postal_code, customer_pet_type, customer_pet_name, customer_pet_breed,
       country.country_id
FROM r LEFT JOIN country ON r.customer_country = country.country_name
WHERE rn = 1
