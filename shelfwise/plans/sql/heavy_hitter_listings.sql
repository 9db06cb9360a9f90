-- heavy_hitter_listings: DuckDB statement over the raw tables, used to check the Spark job.
WITH u AS (
  SELECT country_code, listing_id, sum(quantity) AS units FROM listing_sales WHERE country_code IN ('US', 'CA', 'MX', 'BR') GROUP BY 1, 2
), t AS (SELECT country_code, sum(units) AS total FROM u GROUP BY 1)
SELECT u.country_code, u.listing_id, CAST(u.units AS DOUBLE) AS est_units FROM u JOIN t USING (country_code) WHERE u.units >= 0.01 * t.total
