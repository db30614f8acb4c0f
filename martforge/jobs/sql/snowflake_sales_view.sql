-- Every sale with the attributes of the first row of its customer, product, supplier and store.
WITH c AS (SELECT DISTINCT ON (sale_customer_id) * FROM raw_data WHERE sale_customer_id IS NOT NULL ORDER BY sale_customer_id, source_file, id),
p AS (SELECT DISTINCT ON (sale_product_id) * FROM raw_data WHERE sale_product_id IS NOT NULL ORDER BY sale_product_id, source_file, id),
u AS (SELECT DISTINCT ON (supplier_name) * FROM raw_data WHERE supplier_name <> '' ORDER BY supplier_name, source_file, id),
t AS (SELECT DISTINCT ON (store_name) * FROM raw_data WHERE store_name <> '' ORDER BY store_name, source_file, id)
SELECT CAST(r.id AS BIGINT) AS source_id, r.sale_customer_id AS customer_id, nullif(c.customer_country, '') AS customer_country,
       nullif(c.customer_pet_type, '') AS pet_type, nullif(c.customer_pet_breed, '') AS breed, r.sale_product_id AS product_id,
       nullif(p.product_category, '') AS category, nullif(p.pet_category, '') AS pet_category, nullif(p.product_brand, '') AS brand,
       nullif(p.product_material, '') AS material, nullif(p.supplier_name, '') AS supplier_name, nullif(u.supplier_country, '') AS supplier_country,
       nullif(r.store_name, '') AS store_name, nullif(t.store_country, '') AS store_country,
       CASE WHEN regexp_full_match(r.sale_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(r.sale_date, '%m/%d/%Y') AS DATE) END AS sale_date,
       r.sale_quantity, r.sale_total_price
FROM raw_data r LEFT JOIN c ON r.sale_customer_id = c.sale_customer_id LEFT JOIN p ON r.sale_product_id = p.sale_product_id
LEFT JOIN u ON p.supplier_name = u.supplier_name LEFT JOIN t ON r.store_name = t.store_name
