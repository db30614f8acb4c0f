-- Messages that are not decodable objects or lack an integer sale key.
SELECT kafka_partition, kafka_offset,
       CASE WHEN value IS NULL OR NOT json_valid(value) OR json_type(value) <> 'OBJECT' THEN 'undecodable'
            ELSE 'bad_key' END AS reason
FROM sale_stream
WHERE value IS NULL OR NOT json_valid(value) OR json_type(value) <> 'OBJECT' OR CASE WHEN regexp_full_match(json_extract_string(value, '$.global_sale_id'), '[+-]?[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.global_sale_id') AS BIGINT) END IS NULL
