-- Revenue, quantity and rows per month of the parsed sale date.
SELECT strftime(CASE WHEN regexp_full_match(sale_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(sale_date, '%m/%d/%Y') AS DATE) END, '%Y-%m') AS year_month, SUM(sale_total_price) AS revenue,
       SUM(sale_quantity) AS quantity, COUNT(*) AS orders
FROM raw_data GROUP BY 1
