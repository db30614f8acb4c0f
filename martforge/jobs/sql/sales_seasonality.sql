-- Monthly revenue over a twelfth of the year's, in years with sales in all months.
WITH m AS (
  SELECT year(d) AS y, month(d) AS sale_month, coalesce(sum(p), 0) AS rev
  FROM (SELECT CASE WHEN regexp_full_match(sale_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(sale_date, '%m/%d/%Y') AS DATE) END AS d, CAST(sale_total_price AS DOUBLE) AS p FROM raw_data UNION ALL SELECT CASE WHEN regexp_full_match(sale_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(sale_date, '%m/%d/%Y') AS DATE) END, sale_total_price FROM raw_data_ch)
  WHERE d IS NOT NULL GROUP BY 1, 2),
y AS (SELECT y, sum(rev) AS total FROM m GROUP BY y HAVING count(*) = 12 AND sum(rev) > 0)
SELECT CAST(sale_month AS INTEGER) AS sale_month, CAST(count(*) AS INTEGER) AS years, avg(12 * rev / total) AS season_index,
       min(12 * rev / total) AS lowest_index, max(12 * rev / total) AS highest_index
FROM m JOIN y USING (y) GROUP BY 1
