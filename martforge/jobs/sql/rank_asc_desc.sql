-- Products ranked by rating both ways.
WITH p AS (SELECT sale_product_id AS product_id, product_rating
           FROM (SELECT *, row_number() OVER (PARTITION BY sale_product_id ORDER BY source_file, id) AS rn FROM raw_data) r
           WHERE rn = 1)
SELECT product_id, product_rating,
       CAST(row_number() OVER (ORDER BY product_rating DESC NULLS LAST, product_id NULLS FIRST) AS INTEGER) AS rank_desc,
       CAST(row_number() OVER (ORDER BY product_rating ASC NULLS FIRST, product_id NULLS FIRST) AS INTEGER) AS rank_asc
FROM p
