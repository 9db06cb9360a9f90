-- canonical_brand_names: DuckDB statement over the raw tables, used to check the Spark job.
SELECT DISTINCT code_name AS catalog_brand, CASE WHEN lower(substr(code_name, 1, 7)) = 'kestrel' THEN 'Kestrel' WHEN lower(substr(code_name, 1, 7)) = 'nordvik' THEN 'Nordvik' ELSE code_name END AS canonical_brand
FROM code_lists WHERE code_list = 'brand_level' AND is_terminal_level = true AND code_name IS NOT NULL
