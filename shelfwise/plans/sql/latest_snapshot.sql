-- latest_snapshot: DuckDB statement over the raw tables, used to check the Spark job.
WITH invd AS (
  SELECT max(date) AS d FROM inventory_snapshots WHERE region IN ('US', 'CA') AND date <= DATE '2026-06-17'
)
SELECT date, master_id, region, subsidiary_id, availability_detail_status_id, virtual, quantity, inventory_value_usd FROM inventory_snapshots i, invd WHERE i.date = invd.d AND i.region IN ('US', 'CA')
