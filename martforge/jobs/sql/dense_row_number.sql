-- Raw rows numbered 1..n by (source_file, id).
SELECT row_number() OVER (ORDER BY source_file, id) AS row_number, source_file, id FROM raw_data
