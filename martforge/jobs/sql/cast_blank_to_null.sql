-- Numeric text fields of decodable messages as numbers, else null.
SELECT kafka_partition, kafka_offset, CASE WHEN regexp_full_match(json_extract_string(value, '$.customer_age'), '[+-]?[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.customer_age') AS INTEGER) END AS customer_age,
       CASE WHEN regexp_full_match(json_extract_string(value, '$.sale_quantity'), '[+-]?[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.sale_quantity') AS INTEGER) END AS sale_quantity, CASE WHEN regexp_full_match(json_extract_string(value, '$.sale_total_price'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(json_extract_string(value, '$.sale_total_price') AS DECIMAL(12,2)) END AS sale_total_price,
       CASE WHEN regexp_full_match(json_extract_string(value, '$.product_rating'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(json_extract_string(value, '$.product_rating') AS DECIMAL(3,1)) END AS product_rating
FROM sale_stream WHERE value IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT'
