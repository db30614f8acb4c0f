-- Latest message per product id among counted messages.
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
