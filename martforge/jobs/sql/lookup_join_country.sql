-- Country, brand and category ids of each raw row.
WITH country AS (
  SELECT CAST(row_number() OVER (ORDER BY name) AS INTEGER) AS country_id, name AS country_name
  FROM (SELECT DISTINCT name FROM (
    SELECT customer_country AS name FROM raw_data UNION ALL SELECT seller_country FROM raw_data
    UNION ALL SELECT store_country FROM raw_data UNION ALL SELECT supplier_country FROM raw_data) t
    WHERE name IS NOT NULL AND name <> '') d),
brand AS (SELECT CAST(row_number() OVER (ORDER BY name) AS INTEGER) AS brand_id, name
  FROM (SELECT DISTINCT product_brand AS name FROM raw_data WHERE product_brand <> '') d),
category AS (SELECT CAST(row_number() OVER (ORDER BY name) AS INTEGER) AS category_id, name
  FROM (SELECT DISTINCT product_category AS name FROM raw_data WHERE product_category <> '') d)
SELECT r.source_file, r.id, c1.country_id AS customer_country_id, c2.country_id AS seller_country_id,
       c3.country_id AS store_country_id, c4.country_id AS supplier_country_id,
       brand.brand_id, category.category_id
FROM raw_data r
LEFT JOIN country c1 ON r.customer_country = c1.country_name
LEFT JOIN country c2 ON r.seller_country = c2.country_name
LEFT JOIN country c3 ON r.store_country = c3.country_name
LEFT JOIN country c4 ON r.supplier_country = c4.country_name
LEFT JOIN brand ON r.product_brand = brand.name
LEFT JOIN category ON r.product_category = category.name
