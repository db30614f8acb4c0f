-- Scores by the share of customers with a strictly lower value; no date is lowest.
WITH c AS (
  SELECT sale_customer_id AS customer_id, max(CASE WHEN regexp_full_match(sale_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(sale_date, '%m/%d/%Y') AS DATE) END) AS last_sale, count(*) AS orders,
         CAST(coalesce(sum(sale_total_price), 0) AS DECIMAL(22,2)) AS spend
  FROM raw_data WHERE sale_customer_id IS NOT NULL GROUP BY 1)
SELECT customer_id, last_sale, orders, spend,
       CAST(1 + 5 * (rank() OVER (ORDER BY last_sale NULLS FIRST) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER () AS INTEGER) AS spend_score
FROM c
