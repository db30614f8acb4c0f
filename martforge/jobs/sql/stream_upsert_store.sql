-- Latest message per (store name, city) among counted messages.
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
