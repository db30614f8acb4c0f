-- Month/day/year texts of each raw row parsed into dates, else null.
SELECT source_file, id, CASE WHEN regexp_full_match(sale_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(sale_date, '%m/%d/%Y') AS DATE) END AS sale_date,
       CASE WHEN regexp_full_match(product_release_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(product_release_date, '%m/%d/%Y') AS DATE) END AS product_release_date,
       CASE WHEN regexp_full_match(product_expiry_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(product_expiry_date, '%m/%d/%Y') AS DATE) END AS product_expiry_date
FROM raw_data
