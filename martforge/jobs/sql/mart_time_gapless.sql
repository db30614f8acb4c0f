-- Every calendar month between the first and last dated sale, zero when empty.
WITH fact AS (
  SELECT CASE WHEN regexp_full_match(sale_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
              THEN CAST(try_strptime(sale_date, '%m/%d/%Y') AS DATE) END AS d,
         sale_quantity, sale_total_price
  FROM raw_data),
monthly AS (
  SELECT CAST(date_trunc('month', d) AS DATE) AS month_start, sum(sale_total_price) AS rev,
         sum(sale_quantity) AS qty, count(*) AS orders
  FROM fact WHERE d IS NOT NULL GROUP BY 1),
calendar AS (
  SELECT CAST(unnest(generate_series(CAST(min(month_start) AS TIMESTAMP), CAST(max(month_start) AS TIMESTAMP),
                                     INTERVAL 1 MONTH)) AS DATE) AS month_start
  FROM monthly)
SELECT CAST(year(c.month_start) AS INTEGER) AS sale_year, CAST(month(c.month_start) AS INTEGER) AS sale_month,
       strftime(c.month_start, '%Y-%m') AS year_month,
       CAST(coalesce(round(m.rev, 2), 0) AS DOUBLE) AS monthly_revenue,
       CAST(coalesce(m.qty, 0) AS BIGINT) AS monthly_quantity,
       CAST(coalesce(m.orders, 0) AS BIGINT) AS monthly_orders
FROM calendar c LEFT JOIN monthly m ON c.month_start = m.month_start
