-- First raw row of each non-null customer id.
SELECT sale_customer_id, source_file, id, customer_email, customer_age
FROM (SELECT *, row_number() OVER (PARTITION BY sale_customer_id ORDER BY source_file, id) AS rn
      FROM raw_data WHERE sale_customer_id IS NOT NULL) r
WHERE rn = 1
