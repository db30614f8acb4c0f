WITH bought AS (
  SELECT DISTINCT * FROM (
    SELECT sale_customer_id::BIGINT AS customer, sale_product_id::BIGINT AS product FROM raw_data
    UNION ALL SELECT sale_customer_id, sale_product_id FROM raw_data_ch)
  WHERE customer IS NOT NULL AND product IS NOT NULL
), buyers AS (
  SELECT product, count(*) AS n FROM bought GROUP BY product
), pairs AS (
  SELECT a.product AS product_id, b.product AS companion_id, count(*) AS shared_customers
  FROM bought a JOIN bought b ON a.customer = b.customer AND a.product <> b.product GROUP BY ALL
), scored AS (
  SELECT *, shared_customers / (x.n + y.n - shared_customers) AS overlap
  FROM pairs JOIN buyers x ON x.product = product_id JOIN buyers y ON y.product = companion_id
), placed AS (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY overlap DESC, companion_id)::INTEGER AS position FROM scored
)
SELECT product_id, position, companion_id, shared_customers, overlap FROM placed WHERE position <= 5
