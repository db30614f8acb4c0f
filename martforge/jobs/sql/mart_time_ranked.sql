-- Monthly sales with the year's revenue joined back; unparsable dates form one group.
WITH f AS (SELECT CAST(year(CASE WHEN regexp_full_match(sale_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(sale_date, '%m/%d/%Y') AS DATE) END) AS INTEGER) AS y, CAST(month(CASE WHEN regexp_full_match(sale_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(sale_date, '%m/%d/%Y') AS DATE) END) AS INTEGER) AS m,
                  sale_quantity, sale_total_price FROM raw_data),
g AS (SELECT y, m, SUM(sale_total_price) AS rev, SUM(sale_quantity) AS qty, COUNT(*) AS n,
             COUNT(sale_total_price) AS np FROM f GROUP BY y, m),
yr AS (SELECT y, SUM(sale_total_price) AS yrev FROM f WHERE y IS NOT NULL GROUP BY y)
SELECT g.y AS sale_year, g.m AS sale_month,
       CASE WHEN g.y IS NOT NULL THEN printf('%04d-%02d', g.y, g.m) END AS year_month,
       CAST(round(g.rev, 2) AS DOUBLE) AS monthly_revenue, g.qty AS monthly_quantity, g.n AS monthly_orders,
       CASE WHEN g.np > 0 THEN CAST((2 * CAST(g.rev * 100 AS HUGEINT) + g.np) // (2 * g.np) AS DOUBLE) / 100 END AS avg_order_size,
       CAST(round(yr.yrev, 2) AS DOUBLE) AS yearly_revenue
FROM g LEFT JOIN yr ON g.y = yr.y
