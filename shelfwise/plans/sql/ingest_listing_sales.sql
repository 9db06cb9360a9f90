-- ingest_listing_sales: DuckDB statement over the raw tables, used to check the Spark job.
SELECT listing_id, order_date, country_code, converted_revenue, quantity, loaded_at FROM (
  SELECT *, row_number() OVER (PARTITION BY listing_id, order_date, country_code ORDER BY loaded_at DESC, converted_revenue DESC, quantity DESC) AS rn
  FROM listing_sales WHERE regexp_full_match(coalesce(country_code, ''), '[A-Z]{2}') AND quantity IS NOT NULL AND converted_revenue IS NOT NULL
) WHERE rn = 1
