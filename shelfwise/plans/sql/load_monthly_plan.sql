-- load_monthly_plan: DuckDB statement over the raw tables, used to check the Spark job.
WITH pl AS (
  SELECT plan_version, partner, month, CAST(date_trunc('month', coalesce(
    try_strptime(month, '%Y-%m-%d'), try_strptime(month, '%Y-%m-%d %H:%M:%S'), try_strptime(month, '%m/%d/%Y'),
    try_strptime(month, '%Y-%m'), try_strptime(month, '%Y%m'), try_strptime(month, '%b-%Y'), try_strptime(month, '%b %Y'))) AS DATE) AS month_start, CASE WHEN lower(substr(partner, 1, 7)) = 'kestrel' THEN 'Kestrel' WHEN lower(substr(partner, 1, 7)) = 'nordvik' THEN 'Nordvik' ELSE partner END AS partner_brand, units FROM monthly_plan
)
SELECT plan_version, partner, month, month_start, partner_brand, units FROM pl
