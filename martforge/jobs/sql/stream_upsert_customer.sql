-- Latest message per customer id among counted messages.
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
