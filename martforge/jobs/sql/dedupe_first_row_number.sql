-- First row per non-blank supplier (name, city) over both systems, second system first.
WITH rows AS (
  SELECT 1 AS src, CAST(id AS BIGINT) AS id, CAST(NULL AS VARCHAR) AS source_file, supplier_name, supplier_city, supplier_email FROM raw_data_ch
  UNION ALL
  SELECT 2 AS src, CAST(id AS BIGINT) AS id, source_file, supplier_name, supplier_city, supplier_email FROM raw_data),
r AS (SELECT *, row_number() OVER (PARTITION BY supplier_name, supplier_city ORDER BY src, id, source_file) AS rn
      FROM rows WHERE supplier_name <> '')
SELECT supplier_name, supplier_city, src, id, supplier_email FROM r WHERE rn = 1
