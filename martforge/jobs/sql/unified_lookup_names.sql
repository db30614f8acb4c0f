WITH sales AS (
  SELECT * EXCLUDE (source_file) FROM raw_data UNION ALL BY NAME SELECT * FROM raw_data_ch
), held AS (
  SELECT 'country' AS lookup, unnest([customer_country, seller_country, store_country, supplier_country]) AS spelling FROM sales
  UNION ALL SELECT 'brand', product_brand FROM sales
  UNION ALL SELECT 'category', product_category FROM sales
  UNION ALL SELECT 'pet_category', pet_category FROM sales
  UNION ALL SELECT 'pet_type', customer_pet_type FROM sales
  UNION ALL SELECT 'breed', customer_pet_breed FROM sales
  UNION ALL SELECT 'material', product_material FROM sales
), named AS (
  SELECT lookup, spelling, count(*) AS uses, lower(trim(regexp_replace(spelling, '[ \t\r\n]+', ' ', 'g'))) AS name FROM held GROUP BY lookup, spelling
)
SELECT lookup, spelling, uses, first(spelling) OVER (PARTITION BY lookup, name ORDER BY uses DESC, spelling) AS standard_name
FROM named WHERE name <> ''
