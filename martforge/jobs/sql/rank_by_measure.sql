-- Every store ranked by revenue, highest first, null revenue last.
WITH s AS (SELECT store_name, store_city, SUM(sale_total_price) AS revenue FROM raw_data GROUP BY store_name, store_city)
SELECT store_name, store_city, revenue,
       CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, store_name NULLS FIRST, store_city NULLS FIRST) AS INTEGER) AS rank
FROM s
