WITH sales AS (
  SELECT sale_date, product_category, customer_country, store_country, sale_total_price::DOUBLE AS price, sale_customer_id FROM raw_data
  UNION ALL SELECT sale_date, product_category, customer_country, store_country, sale_total_price, sale_customer_id FROM raw_data_ch
), dated AS (
  SELECT *, CASE WHEN regexp_full_match(sale_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN year(try_strptime(sale_date, '%m/%d/%Y'))::INTEGER END AS sale_year FROM sales
)
SELECT concat_ws(',', CASE WHEN grouping(sale_year) = 0 THEN 'sale_year' END, CASE WHEN grouping(product_category) = 0 THEN 'product_category' END,
                 CASE WHEN grouping(customer_country) = 0 THEN 'customer_country' END, CASE WHEN grouping(store_country) = 0 THEN 'store_country' END) AS grouped_by,
       sale_year, product_category, customer_country, store_country,
       count(*) AS sales, coalesce(sum(price), 0) AS revenue, count(DISTINCT sale_customer_id) AS customers
FROM dated GROUP BY CUBE (sale_year, product_category, customer_country, store_country)
