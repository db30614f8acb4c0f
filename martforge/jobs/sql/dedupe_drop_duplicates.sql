-- First raw row of each product id, null ids forming one group.
SELECT sale_product_id, source_file, id, product_price, supplier_name
FROM (SELECT *, row_number() OVER (PARTITION BY sale_product_id ORDER BY source_file, id) AS rn
      FROM raw_data) r
WHERE rn = 1
