-- Final row count of each streaming star table, counted messages and rejects.
SELECT 'dim_customer' AS table_name, COUNT(*) AS row_count FROM (
WITH m AS (SELECT kafka_partition, kafka_offset, kafka_ts, value FROM sale_stream
           WHERE value IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT'),
counted AS (SELECT * FROM m WHERE CASE WHEN regexp_full_match(json_extract_string(value, '$.global_sale_id'), '[+-]?[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.global_sale_id') AS BIGINT) END IS NOT NULL),
t AS (SELECT kafka_ts, kafka_partition, kafka_offset,
       CASE WHEN regexp_full_match(json_extract_string(value, '$.sale_customer_id'), '[+-]?[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.sale_customer_id') AS BIGINT) END AS customer_id,
       json_extract_string(value, '$.customer_first_name') AS first_name,
       json_extract_string(value, '$.customer_last_name') AS last_name,
       CASE WHEN regexp_full_match(json_extract_string(value, '$.customer_age'), '[+-]?[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.customer_age') AS INTEGER) END AS age,
       json_extract_string(value, '$.customer_email') AS email,
       json_extract_string(value, '$.customer_country') AS country,
       json_extract_string(value, '$.customer_postal_code') AS postal_code,
       json_extract_string(value, '$.customer_pet_type') AS pet_type,
       json_extract_string(value, '$.customer_pet_name') AS pet_name,
       json_extract_string(value, '$.customer_pet_breed') AS pet_breed
      FROM counted)
SELECT customer_id, first_name, last_name, age, email, country, postal_code, pet_type, pet_name, pet_breed
FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY kafka_ts DESC, kafka_partition DESC, kafka_offset DESC) AS rn
      FROM t WHERE customer_id IS NOT NULL) r
WHERE rn = 1
) dim_customer
UNION ALL
SELECT 'dim_seller' AS table_name, COUNT(*) AS row_count FROM (
WITH m AS (SELECT kafka_partition, kafka_offset, kafka_ts, value FROM sale_stream
           WHERE value IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT'),
counted AS (SELECT * FROM m WHERE CASE WHEN regexp_full_match(json_extract_string(value, '$.global_sale_id'), '[+-]?[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.global_sale_id') AS BIGINT) END IS NOT NULL),
t AS (SELECT kafka_ts, kafka_partition, kafka_offset,
       CASE WHEN regexp_full_match(json_extract_string(value, '$.sale_seller_id'), '[+-]?[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.sale_seller_id') AS BIGINT) END AS seller_id,
       json_extract_string(value, '$.seller_first_name') AS first_name,
       json_extract_string(value, '$.seller_last_name') AS last_name,
       json_extract_string(value, '$.seller_email') AS email,
       json_extract_string(value, '$.seller_country') AS country,
       json_extract_string(value, '$.seller_postal_code') AS postal_code
      FROM counted)
SELECT seller_id, first_name, last_name, email, country, postal_code
FROM (SELECT *, row_number() OVER (PARTITION BY seller_id ORDER BY kafka_ts DESC, kafka_partition DESC, kafka_offset DESC) AS rn
      FROM t WHERE seller_id IS NOT NULL) r
WHERE rn = 1
) dim_seller
UNION ALL
SELECT 'dim_product' AS table_name, COUNT(*) AS row_count FROM (
WITH m AS (SELECT kafka_partition, kafka_offset, kafka_ts, value FROM sale_stream
           WHERE value IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT'),
counted AS (SELECT * FROM m WHERE CASE WHEN regexp_full_match(json_extract_string(value, '$.global_sale_id'), '[+-]?[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.global_sale_id') AS BIGINT) END IS NOT NULL),
t AS (SELECT kafka_ts, kafka_partition, kafka_offset,
       CASE WHEN regexp_full_match(json_extract_string(value, '$.sale_product_id'), '[+-]?[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.sale_product_id') AS BIGINT) END AS product_id,
       json_extract_string(value, '$.product_name') AS product_name,
       json_extract_string(value, '$.product_category') AS category,
       CASE WHEN regexp_full_match(json_extract_string(value, '$.product_price'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(json_extract_string(value, '$.product_price') AS DECIMAL(10,2)) END AS price,
       CASE WHEN regexp_full_match(json_extract_string(value, '$.product_quantity'), '[+-]?[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.product_quantity') AS INTEGER) END AS quantity,
       CASE WHEN regexp_full_match(json_extract_string(value, '$.product_rating'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(json_extract_string(value, '$.product_rating') AS DECIMAL(3,1)) END AS rating,
       CASE WHEN regexp_full_match(json_extract_string(value, '$.product_reviews'), '[+-]?[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.product_reviews') AS INTEGER) END AS reviews,
       CASE WHEN regexp_full_match(json_extract_string(value, '$.product_release_date'), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(json_extract_string(value, '$.product_release_date'), '%m/%d/%Y') AS DATE) END AS release_date,
       CASE WHEN regexp_full_match(json_extract_string(value, '$.product_expiry_date'), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(json_extract_string(value, '$.product_expiry_date'), '%m/%d/%Y') AS DATE) END AS expiry_date,
       json_extract_string(value, '$.product_description') AS description,
       json_extract_string(value, '$.supplier_name') AS supplier_name,
       json_extract_string(value, '$.supplier_city') AS supplier_city
      FROM counted)
SELECT product_id, product_name, category, price, quantity, rating, reviews, release_date, expiry_date, description, supplier_name, supplier_city
FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY kafka_ts DESC, kafka_partition DESC, kafka_offset DESC) AS rn
      FROM t WHERE product_id IS NOT NULL) r
WHERE rn = 1
) dim_product
UNION ALL
SELECT 'dim_store' AS table_name, COUNT(*) AS row_count FROM (
WITH m AS (SELECT kafka_partition, kafka_offset, kafka_ts, value FROM sale_stream
           WHERE value IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT'),
counted AS (SELECT * FROM m WHERE CASE WHEN regexp_full_match(json_extract_string(value, '$.global_sale_id'), '[+-]?[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.global_sale_id') AS BIGINT) END IS NOT NULL),
t AS (SELECT kafka_ts, kafka_partition, kafka_offset,
       json_extract_string(value, '$.store_name') AS store_name,
       json_extract_string(value, '$.store_city') AS store_city,
       json_extract_string(value, '$.store_location') AS location,
       json_extract_string(value, '$.store_state') AS state,
       json_extract_string(value, '$.store_country') AS country,
       json_extract_string(value, '$.store_phone') AS phone,
       json_extract_string(value, '$.store_email') AS email
      FROM counted)
SELECT store_name, store_city, location, state, country, phone, email
FROM (SELECT *, row_number() OVER (PARTITION BY store_name, store_city ORDER BY kafka_ts DESC, kafka_partition DESC, kafka_offset DESC) AS rn
      FROM t WHERE store_name IS NOT NULL AND store_city IS NOT NULL) r
WHERE rn = 1
) dim_store
UNION ALL
SELECT 'dim_supplier' AS table_name, COUNT(*) AS row_count FROM (
WITH m AS (SELECT kafka_partition, kafka_offset, kafka_ts, value FROM sale_stream
           WHERE value IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT'),
counted AS (SELECT * FROM m WHERE CASE WHEN regexp_full_match(json_extract_string(value, '$.global_sale_id'), '[+-]?[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.global_sale_id') AS BIGINT) END IS NOT NULL),
t AS (SELECT kafka_ts, kafka_partition, kafka_offset,
       json_extract_string(value, '$.supplier_name') AS supplier_name,
       json_extract_string(value, '$.supplier_city') AS supplier_city,
       json_extract_string(value, '$.supplier_contact') AS contact,
       json_extract_string(value, '$.supplier_email') AS email,
       json_extract_string(value, '$.supplier_phone') AS phone,
       json_extract_string(value, '$.supplier_address') AS address,
       json_extract_string(value, '$.supplier_country') AS country
      FROM counted)
SELECT supplier_name, supplier_city, contact, email, phone, address, country
FROM (SELECT *, row_number() OVER (PARTITION BY supplier_name, supplier_city ORDER BY kafka_ts DESC, kafka_partition DESC, kafka_offset DESC) AS rn
      FROM t WHERE supplier_name IS NOT NULL AND supplier_city IS NOT NULL) r
WHERE rn = 1
) dim_supplier
UNION ALL
SELECT 'fact_sales' AS table_name, COUNT(*) AS row_count FROM (
WITH m AS (SELECT kafka_partition, kafka_offset, kafka_ts, value FROM sale_stream
           WHERE value IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT'),
counted AS (SELECT * FROM m WHERE CASE WHEN regexp_full_match(json_extract_string(value, '$.global_sale_id'), '[+-]?[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.global_sale_id') AS BIGINT) END IS NOT NULL),
t AS (SELECT kafka_ts, kafka_partition, kafka_offset,
       CASE WHEN regexp_full_match(json_extract_string(value, '$.global_sale_id'), '[+-]?[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.global_sale_id') AS BIGINT) END AS sale_id,
       CASE WHEN regexp_full_match(json_extract_string(value, '$.sale_customer_id'), '[+-]?[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.sale_customer_id') AS BIGINT) END AS customer_id,
       CASE WHEN regexp_full_match(json_extract_string(value, '$.sale_seller_id'), '[+-]?[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.sale_seller_id') AS BIGINT) END AS seller_id,
       CASE WHEN regexp_full_match(json_extract_string(value, '$.sale_product_id'), '[+-]?[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.sale_product_id') AS BIGINT) END AS product_id,
       json_extract_string(value, '$.store_name') AS store_name,
       json_extract_string(value, '$.store_city') AS store_city,
       CASE WHEN regexp_full_match(json_extract_string(value, '$.sale_date'), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(json_extract_string(value, '$.sale_date'), '%m/%d/%Y') AS DATE) END AS sale_date,
       CASE WHEN regexp_full_match(json_extract_string(value, '$.sale_quantity'), '[+-]?[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.sale_quantity') AS INTEGER) END AS sale_quantity,
       CASE WHEN regexp_full_match(json_extract_string(value, '$.sale_total_price'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(json_extract_string(value, '$.sale_total_price') AS DECIMAL(12,2)) END AS sale_total_price
      FROM counted)
SELECT sale_id, customer_id, seller_id, product_id, store_name, store_city, sale_date, sale_quantity, sale_total_price
FROM (SELECT *, row_number() OVER (PARTITION BY sale_id ORDER BY kafka_ts DESC, kafka_partition DESC, kafka_offset DESC) AS rn
      FROM t WHERE sale_id IS NOT NULL) r
WHERE rn = 1
) fact_sales
UNION ALL
SELECT 'rejected', COUNT(*) FROM (
SELECT kafka_partition, kafka_offset,
       CASE WHEN value IS NULL OR NOT json_valid(value) OR json_type(value) <> 'OBJECT' THEN 'undecodable'
            ELSE 'bad_key' END AS reason
FROM sale_stream
WHERE value IS NULL OR NOT json_valid(value) OR json_type(value) <> 'OBJECT' OR CASE WHEN regexp_full_match(json_extract_string(value, '$.global_sale_id'), '[+-]?[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.global_sale_id') AS BIGINT) END IS NULL
) rejected
UNION ALL
SELECT 'messages', (SELECT COUNT(*) FROM sale_stream) - (SELECT COUNT(*) FROM (
SELECT kafka_partition, kafka_offset,
       CASE WHEN value IS NULL OR NOT json_valid(value) OR json_type(value) <> 'OBJECT' THEN 'undecodable'
            ELSE 'bad_key' END AS reason
FROM sale_stream
WHERE value IS NULL OR NOT json_valid(value) OR json_type(value) <> 'OBJECT' OR CASE WHEN regexp_full_match(json_extract_string(value, '$.global_sale_id'), '[+-]?[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.global_sale_id') AS BIGINT) END IS NULL
) rejected)
