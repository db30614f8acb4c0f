-- Store revenue with its city's revenue; a null city gets none.
WITH s AS (SELECT store_name, store_city, SUM(sale_total_price) AS store_revenue
           FROM raw_data GROUP BY store_name, store_city),
c AS (SELECT store_city, SUM(sale_total_price) AS city_revenue
      FROM raw_data WHERE store_city IS NOT NULL GROUP BY store_city)
SELECT s.store_name, s.store_city, s.store_revenue, c.city_revenue
FROM s LEFT JOIN c ON s.store_city = c.store_city
