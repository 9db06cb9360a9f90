-- forecast_version_as_of: DuckDB statement over the raw tables, used to check the Spark job.
SELECT master_id, marketplace_id, week_start, effective_start_date, effective_end_date, base_rate, base_rate_overwrite, promo_increase, promo_increase_overwrite, seasonal_increase, seasonal_increase_overwrite FROM demand_forecasts
WHERE effective_start_date <= DATE '2026-06-17' AND (effective_end_date IS NULL OR effective_end_date >= DATE '2026-06-17')
