-- Sale dates of both sources parsed as month/day/year, else null.
SELECT 1 AS src, CAST(id AS BIGINT) AS raw_id, sale_date, CASE WHEN regexp_full_match(sale_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(sale_date, '%m/%d/%Y') AS DATE) END AS sale_date_parsed FROM raw_data_ch
UNION ALL
SELECT 2, CAST(id AS BIGINT), sale_date, CASE WHEN regexp_full_match(sale_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(sale_date, '%m/%d/%Y') AS DATE) END FROM raw_data
