-- Typed fields of every decodable message: numbers from text, blanks and junk as null.
SELECT kafka_partition, kafka_offset,
       CASE WHEN regexp_full_match(json_extract_string(value, '$.global_sale_id'), '[+-]?[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.global_sale_id') AS BIGINT) END AS sale_id,
       CASE WHEN regexp_full_match(json_extract_string(value, '$.sale_customer_id'), '[+-]?[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.sale_customer_id') AS BIGINT) END AS customer_id,
       CASE WHEN regexp_full_match(json_extract_string(value, '$.sale_product_id'), '[+-]?[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.sale_product_id') AS BIGINT) END AS product_id,
       CASE WHEN regexp_full_match(json_extract_string(value, '$.sale_quantity'), '[+-]?[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.sale_quantity') AS INTEGER) END AS sale_quantity,
       CASE WHEN regexp_full_match(json_extract_string(value, '$.sale_total_price'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(json_extract_string(value, '$.sale_total_price') AS DECIMAL(12,2)) END AS sale_total_price,
       CASE WHEN regexp_full_match(json_extract_string(value, '$.sale_date'), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(json_extract_string(value, '$.sale_date'), '%m/%d/%Y') AS DATE) END AS sale_date,
       json_extract_string(value, '$.store_name') AS store_name,
       json_extract_string(value, '$.store_city') AS store_city
FROM sale_stream WHERE value IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT'
