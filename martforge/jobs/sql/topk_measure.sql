-- Ten products with the highest revenue from raw rows.
WITH p AS (SELECT sale_product_id AS product_id, SUM(sale_total_price) AS revenue
           FROM raw_data WHERE sale_product_id IS NOT NULL GROUP BY sale_product_id)
SELECT product_id, revenue,
       CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, product_id) AS INTEGER) AS rank
FROM p ORDER BY revenue DESC NULLS LAST, product_id LIMIT 10
