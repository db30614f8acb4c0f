-- Text fields of every decodable message.
SELECT kafka_partition, kafka_offset, json_extract_string(value, '$.global_sale_id') AS global_sale_id, json_extract_string(value, '$.sale_customer_id') AS sale_customer_id,
       json_extract_string(value, '$.sale_quantity') AS sale_quantity, json_extract_string(value, '$.sale_total_price') AS sale_total_price,
       json_extract_string(value, '$.customer_country') AS customer_country, json_extract_string(value, '$.sale_date') AS sale_date
FROM sale_stream WHERE value IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT'
