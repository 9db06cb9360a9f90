-- load_inventory_snapshots: DuckDB statement over the raw tables, used to check the Spark job.
SELECT date, master_id, region, subsidiary_id, availability_detail_status_id, virtual, quantity, inventory_value_usd FROM inventory_snapshots WHERE region IS NOT NULL AND quantity IS NOT NULL
