-- Monthly report over valid dates of both sources.
WITH f AS (SELECT CASE WHEN regexp_full_match(sale_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(sale_date, '%m/%d/%Y') AS DATE) END AS d, CAST(sale_total_price AS DOUBLE) AS p, CAST(sale_quantity AS BIGINT) AS q FROM raw_data
           UNION ALL SELECT CASE WHEN regexp_full_match(sale_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(sale_date, '%m/%d/%Y') AS DATE) END, sale_total_price, sale_quantity FROM raw_data_ch)
SELECT CAST(year(d) AS INTEGER) AS sale_year, CAST(month(d) AS INTEGER) AS sale_month, SUM(p) AS total_revenue,
       CAST(COUNT(*) AS INTEGER) AS total_orders, AVG(p) AS avg_order_value, CAST(SUM(q) AS INTEGER) AS total_quantity
FROM f WHERE d IS NOT NULL GROUP BY 1, 2
