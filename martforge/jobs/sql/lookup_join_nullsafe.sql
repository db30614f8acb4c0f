-- Store id per raw row, city compared null-safely.
WITH store AS (
  SELECT CAST(row_number() OVER (ORDER BY store_name NULLS FIRST, store_city NULLS FIRST) AS INTEGER) AS store_id,
         store_name, store_city, store_state, store_country
  FROM (SELECT *, row_number() OVER (PARTITION BY store_name, store_city ORDER BY source_file, id) AS rn
        FROM raw_data) r WHERE rn = 1)
SELECT r.source_file, r.id, store.store_id
FROM raw_data r LEFT JOIN store
  ON r.store_name = store.store_name AND r.store_city IS NOT DISTINCT FROM store.store_city
