-- Stretches of equal contact data among the first deliveries of each customer's messages.
WITH m AS (
  SELECT value, min((kafka_ts, kafka_partition, kafka_offset)) AS arrived FROM sale_stream
  WHERE value IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT' GROUP BY value),
t AS (
  SELECT arrived, json_extract_string(value, '$.customer_email') AS email, json_extract_string(value, '$.customer_country') AS country, json_extract_string(value, '$.customer_postal_code') AS postal_code,
         CASE WHEN regexp_full_match(json_extract_string(value, '$.sale_customer_id'), '[+-]?[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.sale_customer_id') AS BIGINT) END AS customer_id,
         CASE WHEN regexp_full_match(json_extract_string(value, '$.global_sale_id'), '[+-]?[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.global_sale_id') AS BIGINT) END AS sale_id,
         CASE WHEN regexp_full_match(json_extract_string(value, '$.customer_age'), '[+-]?[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.customer_age') AS INTEGER) END AS age
  FROM m),
b AS (
  SELECT *, row_number() OVER w = 1 OR email IS DISTINCT FROM lag(email) OVER w OR age IS DISTINCT FROM lag(age) OVER w
            OR country IS DISTINCT FROM lag(country) OVER w OR postal_code IS DISTINCT FROM lag(postal_code) OVER w AS begins
  FROM t WHERE customer_id IS NOT NULL AND sale_id IS NOT NULL WINDOW w AS (PARTITION BY customer_id ORDER BY arrived))
SELECT customer_id, CAST(row_number() OVER v AS INTEGER) AS version, email, age, country, postal_code, arrived[1] AT TIME ZONE 'UTC' AS valid_from, (lead(arrived[1]) OVER v) AT TIME ZONE 'UTC' AS valid_to
FROM b WHERE begins WINDOW v AS (PARTITION BY customer_id ORDER BY arrived)
