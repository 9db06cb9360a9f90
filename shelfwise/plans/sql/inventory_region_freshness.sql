-- inventory_region_freshness: DuckDB statement over the raw tables, used to check the Spark job.
WITH r AS (
  SELECT region, max(date) AS latest_date FROM inventory_snapshots WHERE date <= DATE '2026-06-17' GROUP BY 1
), c AS (
  SELECT r.region, r.latest_date, count(*) AS n FROM r JOIN inventory_snapshots i
    ON i.region IS NOT DISTINCT FROM r.region AND i.date = r.latest_date GROUP BY 1, 2
)
SELECT region, latest_date, CAST(n AS BIGINT) AS rows_on_latest, CAST(datediff('day', latest_date, DATE '2026-06-17') AS INTEGER) AS days_behind,
  latest_date < (SELECT max(latest_date) FROM r) AS is_late FROM c
