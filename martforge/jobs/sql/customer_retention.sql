-- Customers by first month and the months in which they bought.
WITH s AS (
  SELECT DISTINCT sale_customer_id AS c, date_trunc('month', d) AS m
  FROM (SELECT sale_customer_id, CASE WHEN regexp_full_match(sale_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(sale_date, '%m/%d/%Y') AS DATE) END AS d FROM raw_data UNION ALL SELECT sale_customer_id, CASE WHEN regexp_full_match(sale_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(sale_date, '%m/%d/%Y') AS DATE) END FROM raw_data_ch)
  WHERE sale_customer_id IS NOT NULL AND d IS NOT NULL),
f AS (SELECT c, min(m) AS first FROM s GROUP BY c),
size AS (SELECT first, count(*) AS n FROM f GROUP BY first)
SELECT strftime(first, '%Y-%m') AS cohort_month, CAST(datediff('month', first, m) AS INTEGER) AS months_since,
       any_value(size.n) AS cohort_size, count(*) AS active_customers, count(*) / any_value(size.n) AS retention
FROM s JOIN f USING (c) JOIN size USING (first) GROUP BY first, m
