-- demand_forecast_horizon: DuckDB statement over the raw tables, used to check the Spark job.
WITH tb AS (
  SELECT parent_id AS partner_id, code_id AS brand_code_id, code_name AS brand_name
  FROM code_lists WHERE code_list = 'brand_level' AND is_terminal_level = true
),
pb AS (
  SELECT p.id AS product_id, p.master_id, tb.brand_code_id, tb.brand_name,
         CASE WHEN lower(substr(tb.brand_name, 1, 7)) = 'kestrel' THEN 'Kestrel' WHEN lower(substr(tb.brand_name, 1, 7)) = 'nordvik' THEN 'Nordvik' ELSE tb.brand_name END AS catalog_brand
  FROM products p LEFT JOIN tb ON tb.partner_id = p.partner_id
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
dfh AS (
  SELECT pb.catalog_brand, sum(sp.daily_units) AS fcst_13w_units_total_im, sum(sp.daily_units) / 13.0 AS fcst_13w_units_run_rate_im
  FROM spread sp LEFT JOIN pb ON pb.master_id = sp.master_id
  WHERE sp.day < DATE '2026-09-20'
  GROUP BY 1
)
SELECT * FROM dfh
