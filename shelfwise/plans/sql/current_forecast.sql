-- current_forecast: DuckDB statement over the raw tables, used to check the Spark job.
WITH cur AS (
  SELECT df.* FROM demand_forecasts df
  WHERE df.effective_end_date IS NULL AND df.marketplace_id IN (
    SELECT code_id FROM code_lists WHERE code_list = 'forecast_marketplace'
      AND code_name IN ('Shopwave.us', 'Shopwave.ca', 'Shopwave.mx', 'Shopwave.br', 'Tradeloop US', 'Tradeloop CA', 'Direct Web'))
)
SELECT master_id, marketplace_id, week_start, effective_start_date, effective_end_date, base_rate, base_rate_overwrite, promo_increase, promo_increase_overwrite, seasonal_increase, seasonal_increase_overwrite FROM cur
