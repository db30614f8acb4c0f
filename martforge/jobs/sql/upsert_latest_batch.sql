-- Latest row per customer id: main rows by (source_file, id), then the batch by id.
WITH all_rows AS (
  SELECT sale_customer_id AS customer_id, 0 AS src, source_file, CAST(id AS BIGINT) AS id,
         customer_email, customer_age, customer_country FROM raw_data WHERE sale_customer_id IS NOT NULL
  UNION ALL
  SELECT sale_customer_id, 1, '', id, customer_email, customer_age, customer_country
  FROM raw_data_ch WHERE sale_customer_id IS NOT NULL)
SELECT customer_id, customer_email, customer_age, customer_country
FROM (SELECT *, row_number() OVER (PARTITION BY customer_id
        ORDER BY src DESC, source_file DESC, id DESC, customer_email DESC, customer_age DESC, customer_country DESC) AS rn
      FROM all_rows) r
WHERE rn = 1
