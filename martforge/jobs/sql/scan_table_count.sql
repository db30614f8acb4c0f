-- Rows of the raw table.
SELECT COUNT(*) AS row_count FROM raw_data
