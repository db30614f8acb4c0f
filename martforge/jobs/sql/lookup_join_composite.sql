-- Supplier id per raw row by plain equality on (name, city).
WITH supplier AS (
  SELECT CAST(row_number() OVER (ORDER BY supplier_name NULLS FIRST, supplier_city NULLS FIRST) AS INTEGER) AS supplier_id,
         supplier_name, supplier_city
  FROM (SELECT DISTINCT supplier_name, supplier_city FROM raw_data) d)
SELECT r.source_file, r.id, supplier.supplier_id
FROM raw_data r LEFT JOIN supplier
  ON r.supplier_name = supplier.supplier_name AND r.supplier_city = supplier.supplier_city
