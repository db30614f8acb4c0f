WITH objects AS (
  SELECT kafka_ts::TIMESTAMP AS kafka_ts, json_extract_string(value, '$.global_sale_id') AS number FROM sale_stream
  WHERE value IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT'
), arrived AS (
  SELECT CASE WHEN regexp_full_match(number, '[+-]?[0-9]+') THEN TRY_CAST(number AS BIGINT) END AS sale_id, min(kafka_ts) AS sent FROM objects GROUP BY 1
), along AS (
  SELECT sale_id, sent, lag(sale_id, 1, 0) OVER (ORDER BY sale_id) AS before, lag(sent) OVER (ORDER BY sale_id) AS sent_after FROM arrived WHERE sale_id >= 1
)
SELECT before + 1 AS first_missing, sale_id - 1 AS last_missing, sale_id - before - 1 AS missing_count, sent_after, sent AS sent_before
FROM along WHERE sale_id > before + 1
