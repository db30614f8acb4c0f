-- Different values of each attribute within each key, null counting as one.
WITH dim_customer AS (SELECT ROW(sale_customer_id, 0) AS k, CAST(COLUMNS('^customer_') AS VARCHAR) FROM raw_data WHERE sale_customer_id IS NOT NULL),
dim_seller AS (SELECT ROW(sale_seller_id, 0) AS k, CAST(COLUMNS('^seller_') AS VARCHAR) FROM raw_data WHERE sale_seller_id IS NOT NULL),
dim_product AS (SELECT ROW(sale_product_id, 0) AS k, CAST(COLUMNS('^(product_|pet_category$|supplier_name$|supplier_city$)') AS VARCHAR) FROM raw_data WHERE sale_product_id IS NOT NULL),
dim_store AS (SELECT ROW(store_name, store_city) AS k, CAST(COLUMNS('^store_(location|state|country|phone|email)') AS VARCHAR) FROM raw_data WHERE true),
dim_supplier AS (SELECT ROW(supplier_name, supplier_city) AS k, CAST(COLUMNS('^supplier_(contact|email|phone|address|country)') AS VARCHAR) FROM raw_data WHERE true),
g AS (
  SELECT 'dim_customer' AS table_name, column_name, count(*) AS n, count(DISTINCT v) + max(CAST(v IS NULL AS INTEGER)) > 1 AS differs
    FROM dim_customer UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(* EXCLUDE k))) GROUP BY column_name, k
  UNION ALL SELECT 'dim_seller' AS table_name, column_name, count(*) AS n, count(DISTINCT v) + max(CAST(v IS NULL AS INTEGER)) > 1 AS differs
    FROM dim_seller UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(* EXCLUDE k))) GROUP BY column_name, k
  UNION ALL SELECT 'dim_product' AS table_name, column_name, count(*) AS n, count(DISTINCT v) + max(CAST(v IS NULL AS INTEGER)) > 1 AS differs
    FROM dim_product UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(* EXCLUDE k))) GROUP BY column_name, k
  UNION ALL SELECT 'dim_store' AS table_name, column_name, count(*) AS n, count(DISTINCT v) + max(CAST(v IS NULL AS INTEGER)) > 1 AS differs
    FROM dim_store UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(* EXCLUDE k))) GROUP BY column_name, k
  UNION ALL SELECT 'dim_supplier' AS table_name, column_name, count(*) AS n, count(DISTINCT v) + max(CAST(v IS NULL AS INTEGER)) > 1 AS differs
    FROM dim_supplier UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(* EXCLUDE k))) GROUP BY column_name, k)
SELECT table_name, column_name, count(*) AS key_count, count(*) FILTER (differs) AS conflicting_keys,
       CAST(coalesce(sum(n) FILTER (differs), 0) AS BIGINT) AS affected_rows
FROM g GROUP BY 1, 2
