-- Revenue, sales and stores per store city and country.
WITH s AS (
  SELECT CAST(row_number() OVER (ORDER BY store_name NULLS FIRST, store_city NULLS FIRST) AS INTEGER) AS store_id,
         store_name, store_city, CASE WHEN store_country <> '' THEN store_country END AS country_name
  FROM (SELECT *, row_number() OVER (PARTITION BY store_name, store_city ORDER BY source_file, id) AS rn FROM raw_data) r
  WHERE rn = 1),
f AS (SELECT s.store_id, s.store_city, s.country_name, r.sale_total_price
      FROM raw_data r LEFT JOIN s ON r.store_name = s.store_name AND r.store_city IS NOT DISTINCT FROM s.store_city)
SELECT store_city, country_name, SUM(sale_total_price) AS revenue, COUNT(*) AS sales, COUNT(DISTINCT store_id) AS stores
FROM f GROUP BY store_city, country_name
