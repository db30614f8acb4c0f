-- Latest message per seller id among counted messages.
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
