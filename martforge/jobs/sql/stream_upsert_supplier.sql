-- Latest message per (supplier name, city) among counted messages.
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
