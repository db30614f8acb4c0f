-- Stores ranked by revenue with their city's revenue.
WITH s AS (
  SELECT CAST(row_number() OVER (ORDER BY store_name NULLS FIRST, store_city NULLS FIRST) AS INTEGER) AS store_id,
         store_name, store_city, store_state, CASE WHEN store_country <> '' THEN store_country END AS country_name
  FROM (SELECT *, row_number() OVER (PARTITION BY store_name, store_city ORDER BY source_file, id) AS rn
        FROM raw_data) r WHERE rn = 1),
f AS (SELECT s.store_id, s.store_name, s.store_city, s.store_state, s.country_name, r.sale_quantity, r.sale_total_price
      FROM raw_data r LEFT JOIN s ON r.store_name = s.store_name AND r.store_city IS NOT DISTINCT FROM s.store_city),
g AS (SELECT store_id, store_name, store_city, store_state, country_name, SUM(sale_total_price) AS rev,
             COUNT(*) AS total_orders, SUM(sale_quantity) AS total_quantity, COUNT(sale_total_price) AS n
      FROM f GROUP BY store_id, store_name, store_city, store_state, country_name),
c AS (SELECT store_city, country_name, CAST(round(SUM(sale_total_price), 2) AS DOUBLE) AS city_revenue
      FROM f WHERE store_city IS NOT NULL AND country_name IS NOT NULL GROUP BY store_city, country_name)
SELECT g.store_id, g.store_name, g.store_city, g.store_state, g.country_name,
       CAST(round(rev, 2) AS DOUBLE) AS total_revenue, total_orders, total_quantity,
       CASE WHEN n > 0 THEN CAST((2 * CAST(rev * 100 AS HUGEINT) + n) // (2 * n) AS DOUBLE) / 100 END AS avg_check,
       CAST(row_number() OVER (ORDER BY rev DESC NULLS LAST, g.store_id NULLS FIRST, g.store_name NULLS FIRST,
            g.store_city NULLS FIRST, g.store_state NULLS FIRST, g.country_name NULLS FIRST) AS INTEGER) AS rank_by_revenue,
       c.city_revenue
FROM g LEFT JOIN c ON g.store_city = c.store_city AND g.country_name = c.country_name
