-- inventory_history_by_brand: DuckDB statement over the raw tables, used to check the Spark job.
WITH tb AS (
  SELECT parent_id AS partner_id, code_id AS brand_code_id, code_name AS brand_name
  FROM code_lists WHERE code_list = 'brand_level' AND is_terminal_level = true
),
pb AS (
  SELECT p.id AS product_id, p.master_id, tb.brand_code_id, tb.brand_name,
         CASE WHEN lower(substr(tb.brand_name, 1, 7)) = 'kestrel' THEN 'Kestrel' WHEN lower(substr(tb.brand_name, 1, 7)) = 'nordvik' THEN 'Nordvik' ELSE tb.brand_name END AS catalog_brand
  FROM products p LEFT JOIN tb ON tb.partner_id = p.partner_id
),
owned AS (
  SELECT i.* FROM inventory_snapshots i
  JOIN code_lists su ON su.code_list = 'subsidiary' AND su.code_id = i.subsidiary_id
  JOIN code_lists ad ON ad.code_list = 'availability_status' AND ad.code_id = i.availability_detail_status_id
  WHERE i.region IN ('US', 'CA') AND NOT (su.code_name ILIKE '%no%ownership%') AND NOT (ad.code_name ILIKE '%on%order%')
    AND i.virtual IS DISTINCT FROM true
)
SELECT pb.catalog_brand, o.date, CAST(sum(o.quantity) AS BIGINT) AS inv_units,
  CAST(sum(o.inventory_value_usd) AS DECIMAL(28,2)) AS inv_value_usd
FROM owned o JOIN pb ON pb.master_id = o.master_id WHERE pb.brand_code_id IS NOT NULL GROUP BY 1, 2
