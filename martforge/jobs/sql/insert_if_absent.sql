-- Main customers plus second-system customers with unseen ids.
WITH old AS (SELECT sale_customer_id AS customer_id, customer_email, customer_age, customer_last_name
             FROM (SELECT *, row_number() OVER (PARTITION BY sale_customer_id ORDER BY source_file, id) AS rn
                   FROM raw_data WHERE sale_customer_id IS NOT NULL) r WHERE rn = 1),
new AS (SELECT sale_customer_id AS customer_id, customer_email, customer_age, customer_last_name
        FROM (SELECT *, row_number() OVER (PARTITION BY sale_customer_id
                                           ORDER BY id, customer_email, customer_age, customer_last_name) AS rn
              FROM raw_data_ch WHERE sale_customer_id IS NOT NULL) r WHERE rn = 1)
SELECT * FROM old
UNION ALL
SELECT * FROM new WHERE customer_id NOT IN (SELECT customer_id FROM old)
