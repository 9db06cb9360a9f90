-- item_weeks_of_supply: DuckDB statement over the raw tables, used to check the Spark job.
WITH invd AS (
  SELECT max(date) AS d FROM inventory_snapshots WHERE region IN ('US', 'CA') AND date <= DATE '2026-06-17'
),
owned AS (
  SELECT i.* FROM inventory_snapshots i
  JOIN code_lists su ON su.code_list = 'subsidiary' AND su.code_id = i.subsidiary_id
  JOIN code_lists ad ON ad.code_list = 'availability_status' AND ad.code_id = i.availability_detail_status_id
  WHERE i.region IN ('US', 'CA') AND NOT (su.code_name ILIKE '%no%ownership%') AND NOT (ad.code_name ILIKE '%on%order%')
    AND i.virtual IS DISTINCT FROM true
),
cur AS (
  SELECT df.* FROM demand_forecasts df
  WHERE df.effective_end_date IS NULL AND df.marketplace_id IN (
    SELECT code_id FROM code_lists WHERE code_list = 'forecast_marketplace'
      AND code_name IN ('Shopwave.us', 'Shopwave.ca', 'Shopwave.mx', 'Shopwave.br', 'Tradeloop US', 'Tradeloop CA', 'Direct Web'))
),
res AS (
  SELECT master_id, marketplace_id, week_start,
    coalesce(base_rate_overwrite, base_rate, 0) + coalesce(promo_increase_overwrite, promo_increase, 0)
      + coalesce(seasonal_increase_overwrite, seasonal_increase, 0) AS weekly_units
  FROM cur
),
spread AS (
  SELECT master_id, marketplace_id, CAST(week_start + CAST(k AS INTEGER) AS DATE) AS day, CAST(weekly_units AS DOUBLE) / 7.0 AS daily_units
  FROM res, range(7) t(k)
  WHERE dayofweek(week_start) = 1 AND week_start >= DATE '2026-06-21' AND week_start < DATE '2026-09-20'
),
stock AS (SELECT o.master_id, sum(o.quantity) AS stock_units FROM owned o JOIN invd ON o.date = invd.d GROUP BY 1),
fc AS (SELECT master_id, sum(daily_units) AS fcst_units FROM spread WHERE day < DATE '2026-09-20' GROUP BY 1),
iwos AS (
  SELECT coalesce(stock.master_id, fc.master_id) AS master_id, CAST(coalesce(stock.stock_units, 0) AS BIGINT) AS stock_units,
    CAST(coalesce(fc.fcst_units, 0) AS DOUBLE) AS fcst_units,
    CASE WHEN coalesce(fc.fcst_units, 0) <> 0 THEN coalesce(stock.stock_units, 0) / (coalesce(fc.fcst_units, 0) / 13.0) END AS wos_weeks
  FROM stock FULL JOIN fc ON stock.master_id = fc.master_id
)
SELECT * FROM iwos
