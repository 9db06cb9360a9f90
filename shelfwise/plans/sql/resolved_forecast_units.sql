-- resolved_forecast_units: DuckDB statement over the raw tables, used to check the Spark job.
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
)
SELECT master_id, marketplace_id, week_start, CAST(weekly_units AS DECIMAL(20,4)) AS weekly_units FROM res
