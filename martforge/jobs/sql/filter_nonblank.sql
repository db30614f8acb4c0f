-- Raw rows whose brand is neither null nor ''.
SELECT source_file, id, product_brand FROM raw_data WHERE product_brand IS NOT NULL AND product_brand <> ''
