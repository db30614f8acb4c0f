-- Distinct valid sale dates of both sources with their parts.
WITH d AS (SELECT DISTINCT sale_date FROM (
  SELECT CASE WHEN regexp_full_match(sale_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(sale_date, '%m/%d/%Y') AS DATE) END AS sale_date FROM raw_data UNION ALL SELECT CASE WHEN regexp_full_match(sale_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(sale_date, '%m/%d/%Y') AS DATE) END FROM raw_data_ch) t
  WHERE sale_date IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY sale_date) AS INTEGER) AS date_id, sale_date,
       CAST(day(sale_date) AS INTEGER) AS sale_day, CAST(month(sale_date) AS INTEGER) AS sale_month,
       CAST(year(sale_date) AS INTEGER) AS sale_year
FROM d
