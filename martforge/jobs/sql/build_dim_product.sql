-- Products from their first raw row, with category, brand and supplier ids resolved.
WITH category AS (
  SELECT CAST(row_number() OVER (ORDER BY name) AS INTEGER) AS category_id, name
  FROM (SELECT DISTINCT product_category AS name FROM raw_data WHERE product_category <> '') d),
brand AS (
  SELECT CAST(row_number() OVER (ORDER BY name) AS INTEGER) AS brand_id, name
  FROM (SELECT DISTINCT product_brand AS name FROM raw_data WHERE product_brand <> '') d),
supplier AS (
  SELECT CAST(row_number() OVER (ORDER BY supplier_name NULLS FIRST, supplier_city NULLS FIRST) AS INTEGER) AS supplier_id,
         supplier_name, supplier_city
  FROM (SELECT DISTINCT supplier_name, supplier_city FROM raw_data) d),
r AS (SELECT *, row_number() OVER (PARTITION BY sale_product_id ORDER BY source_file, id) AS rn FROM raw_data)
SELECT r.sale_product_id AS product_id, r.product_name, r.product_price, r.product_rating, r.product_reviews,
       r.product_release_date, r.pet_category, category.category_id, brand.brand_id, supplier.supplier_id
FROM r
LEFT JOIN category ON r.product_category = category.name
LEFT JOIN brand ON r.product_brand = brand.name
LEFT JOIN supplier ON r.supplier_name = supplier.supplier_name
                  AND r.supplier_city IS NOT DISTINCT FROM supplier.supplier_city
WHERE rn = 1
