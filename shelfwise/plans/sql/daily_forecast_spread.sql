-- daily_forecast_spread: DuckDB statement over the raw tables, used to check the Spark job.
WITH cur AS (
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
)
SELECT master_id, marketplace_id, day, sum(daily_units) AS daily_units FROM spread GROUP BY 1, 2, 3
