-- catalog_integrity_check: DuckDB statement over the raw tables, used to check the Spark job.
SELECT 'listing_no_product' AS rule, CAST((SELECT count(*) FROM listings l WHERE l.product_id IS NULL OR l.product_id NOT IN (SELECT id FROM products WHERE id IS NOT NULL)) AS BIGINT) AS bad_rows
UNION ALL
SELECT 'product_no_brand' AS rule, CAST((SELECT count(*) FROM products p WHERE p.partner_id IS NULL OR p.partner_id NOT IN (SELECT parent_id FROM code_lists WHERE code_list = 'brand_level' AND is_terminal_level = true AND parent_id IS NOT NULL)) AS BIGINT) AS bad_rows
UNION ALL
SELECT 'price_unknown_seller' AS rule, CAST((SELECT count(*) FROM listing_prices lp WHERE lp.seller_id IS NULL OR lp.seller_id NOT IN (SELECT code_id FROM code_lists WHERE code_list = 'seller')) AS BIGINT) AS bad_rows
UNION ALL
SELECT 'price_unknown_listing' AS rule, CAST((SELECT count(*) FROM listing_prices lp WHERE lp.l_id IS NULL OR lp.l_id NOT IN (SELECT id FROM listings WHERE id IS NOT NULL)) AS BIGINT) AS bad_rows
UNION ALL
SELECT 'duplicate_listing_id' AS rule, CAST((SELECT count(*) FROM (SELECT listing_id FROM listings WHERE listing_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS BIGINT) AS bad_rows
UNION ALL
SELECT 'listing_without_price' AS rule, CAST((SELECT count(*) FROM listings l WHERE l.id IS NULL OR l.id NOT IN (SELECT l_id FROM listing_prices WHERE l_id IS NOT NULL)) AS BIGINT) AS bad_rows
UNION ALL
SELECT 'seller_listing_orphan' AS rule, CAST((SELECT count(*) FROM seller_listings sl WHERE sl.catalog_listing_id IS NULL OR sl.catalog_listing_id NOT IN (SELECT listing_id FROM listings WHERE listing_id IS NOT NULL)) AS BIGINT) AS bad_rows
UNION ALL
SELECT 'vendor_unknown' AS rule, CAST((SELECT count(*) FROM seller_listings sl WHERE sl.vendor_id IS NULL OR sl.vendor_id NOT IN (SELECT code_id FROM code_lists WHERE code_list = 'vendor')) AS BIGINT) AS bad_rows
