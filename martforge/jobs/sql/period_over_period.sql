-- Each month's revenue beside the previous calendar month's.
WITH m AS (SELECT strftime(CASE WHEN regexp_full_match(sale_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(sale_date, '%m/%d/%Y') AS DATE) END, '%Y-%m') AS year_month, SUM(sale_total_price) AS revenue
           FROM raw_data GROUP BY 1 HAVING year_month IS NOT NULL)
SELECT a.year_month, a.revenue, b.revenue AS prev_revenue, a.revenue - b.revenue AS change,
       CASE WHEN b.revenue <> 0 THEN CAST(a.revenue - b.revenue AS DOUBLE) / CAST(b.revenue AS DOUBLE) END AS change_pct
FROM m a LEFT JOIN m b
  ON b.year_month = strftime(CAST(strptime(a.year_month || '-01', '%Y-%m-%d') AS DATE) - INTERVAL 1 MONTH, '%Y-%m')
