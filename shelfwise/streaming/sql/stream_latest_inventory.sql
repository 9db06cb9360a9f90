-- stream_latest_inventory: DuckDB statement over the raw tables, used to check the Spark job.
WITH m AS (SELECT master_id, region, max(date) AS latest_date FROM inventory_snapshots GROUP BY 1, 2)
SELECT m.master_id, m.region, m.latest_date, CAST(sum(i.quantity) AS BIGINT) AS units, CAST(count(*) AS BIGINT) AS row_count
FROM m JOIN inventory_snapshots i ON i.master_id = m.master_id AND i.region IS NOT DISTINCT FROM m.region AND i.date = m.latest_date
GROUP BY 1, 2, 3
