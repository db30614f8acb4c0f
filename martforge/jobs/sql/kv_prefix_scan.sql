-- Hash keys of the product sales mart: one per product id, null ids stored as 0.
SELECT DISTINCT 'report:product_sales:' || CAST(coalesce(sale_product_id, 0) AS VARCHAR) AS hash_key FROM raw_data
