-- Nulls and exact blanks per raw column, every row counted.
SELECT 'id' AS column_name, count(*) FILTER (WHERE id IS NULL) AS nulls, 0 AS blanks FROM raw_data
UNION ALL SELECT 'customer_first_name' AS column_name, count(*) FILTER (WHERE customer_first_name IS NULL) AS nulls, count(*) FILTER (WHERE customer_first_name = '') AS blanks FROM raw_data
UNION ALL SELECT 'customer_last_name' AS column_name, count(*) FILTER (WHERE customer_last_name IS NULL) AS nulls, count(*) FILTER (WHERE customer_last_name = '') AS blanks FROM raw_data
UNION ALL SELECT 'customer_age' AS column_name, count(*) FILTER (WHERE customer_age IS NULL) AS nulls, 0 AS blanks FROM raw_data
UNION ALL SELECT 'customer_email' AS column_name, count(*) FILTER (WHERE customer_email IS NULL) AS nulls, count(*) FILTER (WHERE customer_email = '') AS blanks FROM raw_data
UNION ALL SELECT 'customer_country' AS column_name, count(*) FILTER (WHERE customer_country IS NULL) AS nulls, count(*) FILTER (WHERE customer_country = '') AS blanks FROM raw_data
UNION ALL SELECT 'customer_postal_code' AS column_name, count(*) FILTER (WHERE customer_postal_code IS NULL) AS nulls, count(*) FILTER (WHERE customer_postal_code = '') AS blanks FROM raw_data
UNION ALL SELECT 'customer_pet_type' AS column_name, count(*) FILTER (WHERE customer_pet_type IS NULL) AS nulls, count(*) FILTER (WHERE customer_pet_type = '') AS blanks FROM raw_data
UNION ALL SELECT 'customer_pet_name' AS column_name, count(*) FILTER (WHERE customer_pet_name IS NULL) AS nulls, count(*) FILTER (WHERE customer_pet_name = '') AS blanks FROM raw_data
UNION ALL SELECT 'customer_pet_breed' AS column_name, count(*) FILTER (WHERE customer_pet_breed IS NULL) AS nulls, count(*) FILTER (WHERE customer_pet_breed = '') AS blanks FROM raw_data
UNION ALL SELECT 'seller_first_name' AS column_name, count(*) FILTER (WHERE seller_first_name IS NULL) AS nulls, count(*) FILTER (WHERE seller_first_name = '') AS blanks FROM raw_data
UNION ALL SELECT 'seller_last_name' AS column_name, count(*) FILTER (WHERE seller_last_name IS NULL) AS nulls, count(*) FILTER (WHERE seller_last_name = '') AS blanks FROM raw_data
UNION ALL SELECT 'seller_email' AS column_name, count(*) FILTER (WHERE seller_email IS NULL) AS nulls, count(*) FILTER (WHERE seller_email = '') AS blanks FROM raw_data
UNION ALL SELECT 'seller_country' AS column_name, count(*) FILTER (WHERE seller_country IS NULL) AS nulls, count(*) FILTER (WHERE seller_country = '') AS blanks FROM raw_data
UNION ALL SELECT 'seller_postal_code' AS column_name, count(*) FILTER (WHERE seller_postal_code IS NULL) AS nulls, count(*) FILTER (WHERE seller_postal_code = '') AS blanks FROM raw_data
UNION ALL SELECT 'product_name' AS column_name, count(*) FILTER (WHERE product_name IS NULL) AS nulls, count(*) FILTER (WHERE product_name = '') AS blanks FROM raw_data
UNION ALL SELECT 'product_category' AS column_name, count(*) FILTER (WHERE product_category IS NULL) AS nulls, count(*) FILTER (WHERE product_category = '') AS blanks FROM raw_data
UNION ALL SELECT 'product_price' AS column_name, count(*) FILTER (WHERE product_price IS NULL) AS nulls, 0 AS blanks FROM raw_data
UNION ALL SELECT 'product_quantity' AS column_name, count(*) FILTER (WHERE product_quantity IS NULL) AS nulls, 0 AS blanks FROM raw_data
UNION ALL SELECT 'sale_date' AS column_name, count(*) FILTER (WHERE sale_date IS NULL) AS nulls, count(*) FILTER (WHERE sale_date = '') AS blanks FROM raw_data
UNION ALL SELECT 'sale_customer_id' AS column_name, count(*) FILTER (WHERE sale_customer_id IS NULL) AS nulls, 0 AS blanks FROM raw_data
UNION ALL SELECT 'sale_seller_id' AS column_name, count(*) FILTER (WHERE sale_seller_id IS NULL) AS nulls, 0 AS blanks FROM raw_data
UNION ALL SELECT 'sale_product_id' AS column_name, count(*) FILTER (WHERE sale_product_id IS NULL) AS nulls, 0 AS blanks FROM raw_data
UNION ALL SELECT 'sale_quantity' AS column_name, count(*) FILTER (WHERE sale_quantity IS NULL) AS nulls, 0 AS blanks FROM raw_data
UNION ALL SELECT 'sale_total_price' AS column_name, count(*) FILTER (WHERE sale_total_price IS NULL) AS nulls, 0 AS blanks FROM raw_data
UNION ALL SELECT 'store_name' AS column_name, count(*) FILTER (WHERE store_name IS NULL) AS nulls, count(*) FILTER (WHERE store_name = '') AS blanks FROM raw_data
UNION ALL SELECT 'store_location' AS column_name, count(*) FILTER (WHERE store_location IS NULL) AS nulls, count(*) FILTER (WHERE store_location = '') AS blanks FROM raw_data
UNION ALL SELECT 'store_city' AS column_name, count(*) FILTER (WHERE store_city IS NULL) AS nulls, count(*) FILTER (WHERE store_city = '') AS blanks FROM raw_data
UNION ALL SELECT 'store_state' AS column_name, count(*) FILTER (WHERE store_state IS NULL) AS nulls, count(*) FILTER (WHERE store_state = '') AS blanks FROM raw_data
UNION ALL SELECT 'store_country' AS column_name, count(*) FILTER (WHERE store_country IS NULL) AS nulls, count(*) FILTER (WHERE store_country = '') AS blanks FROM raw_data
UNION ALL SELECT 'store_phone' AS column_name, count(*) FILTER (WHERE store_phone IS NULL) AS nulls, count(*) FILTER (WHERE store_phone = '') AS blanks FROM raw_data
UNION ALL SELECT 'store_email' AS column_name, count(*) FILTER (WHERE store_email IS NULL) AS nulls, count(*) FILTER (WHERE store_email = '') AS blanks FROM raw_data
UNION ALL SELECT 'pet_category' AS column_name, count(*) FILTER (WHERE pet_category IS NULL) AS nulls, count(*) FILTER (WHERE pet_category = '') AS blanks FROM raw_data
UNION ALL SELECT 'product_weight' AS column_name, count(*) FILTER (WHERE product_weight IS NULL) AS nulls, 0 AS blanks FROM raw_data
UNION ALL SELECT 'product_color' AS column_name, count(*) FILTER (WHERE product_color IS NULL) AS nulls, count(*) FILTER (WHERE product_color = '') AS blanks FROM raw_data
UNION ALL SELECT 'product_size' AS column_name, count(*) FILTER (WHERE product_size IS NULL) AS nulls, count(*) FILTER (WHERE product_size = '') AS blanks FROM raw_data
UNION ALL SELECT 'product_brand' AS column_name, count(*) FILTER (WHERE product_brand IS NULL) AS nulls, count(*) FILTER (WHERE product_brand = '') AS blanks FROM raw_data
UNION ALL SELECT 'product_material' AS column_name, count(*) FILTER (WHERE product_material IS NULL) AS nulls, count(*) FILTER (WHERE product_material = '') AS blanks FROM raw_data
UNION ALL SELECT 'product_description' AS column_name, count(*) FILTER (WHERE product_description IS NULL) AS nulls, count(*) FILTER (WHERE product_description = '') AS blanks FROM raw_data
UNION ALL SELECT 'product_rating' AS column_name, count(*) FILTER (WHERE product_rating IS NULL) AS nulls, 0 AS blanks FROM raw_data
UNION ALL SELECT 'product_reviews' AS column_name, count(*) FILTER (WHERE product_reviews IS NULL) AS nulls, 0 AS blanks FROM raw_data
UNION ALL SELECT 'product_release_date' AS column_name, count(*) FILTER (WHERE product_release_date IS NULL) AS nulls, count(*) FILTER (WHERE product_release_date = '') AS blanks FROM raw_data
UNION ALL SELECT 'product_expiry_date' AS column_name, count(*) FILTER (WHERE product_expiry_date IS NULL) AS nulls, count(*) FILTER (WHERE product_expiry_date = '') AS blanks FROM raw_data
UNION ALL SELECT 'supplier_name' AS column_name, count(*) FILTER (WHERE supplier_name IS NULL) AS nulls, count(*) FILTER (WHERE supplier_name = '') AS blanks FROM raw_data
UNION ALL SELECT 'supplier_contact' AS column_name, count(*) FILTER (WHERE supplier_contact IS NULL) AS nulls, count(*) FILTER (WHERE supplier_contact = '') AS blanks FROM raw_data
UNION ALL SELECT 'supplier_email' AS column_name, count(*) FILTER (WHERE supplier_email IS NULL) AS nulls, count(*) FILTER (WHERE supplier_email = '') AS blanks FROM raw_data
UNION ALL SELECT 'supplier_phone' AS column_name, count(*) FILTER (WHERE supplier_phone IS NULL) AS nulls, count(*) FILTER (WHERE supplier_phone = '') AS blanks FROM raw_data
UNION ALL SELECT 'supplier_address' AS column_name, count(*) FILTER (WHERE supplier_address IS NULL) AS nulls, count(*) FILTER (WHERE supplier_address = '') AS blanks FROM raw_data
UNION ALL SELECT 'supplier_city' AS column_name, count(*) FILTER (WHERE supplier_city IS NULL) AS nulls, count(*) FILTER (WHERE supplier_city = '') AS blanks FROM raw_data
UNION ALL SELECT 'supplier_country' AS column_name, count(*) FILTER (WHERE supplier_country IS NULL) AS nulls, count(*) FILTER (WHERE supplier_country = '') AS blanks FROM raw_data
UNION ALL SELECT 'source_file' AS column_name, count(*) FILTER (WHERE source_file IS NULL) AS nulls, count(*) FILTER (WHERE source_file = '') AS blanks FROM raw_data
