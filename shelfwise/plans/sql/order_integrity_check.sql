-- order_integrity_check: DuckDB statement over the raw tables, used to check the Spark job.
SELECT 'item_no_order' AS rule, CAST((SELECT count(*) FROM order_items oi WHERE oi.order_id IS NULL OR oi.order_id NOT IN (SELECT id FROM channel_orders WHERE id IS NOT NULL)) AS BIGINT) AS bad_rows
UNION ALL
SELECT 'order_no_items' AS rule, CAST((SELECT count(*) FROM channel_orders o WHERE o.id IS NULL OR o.id NOT IN (SELECT order_id FROM order_items WHERE order_id IS NOT NULL)) AS BIGINT) AS bad_rows
UNION ALL
SELECT 'item_unknown_listing' AS rule, CAST((SELECT count(*) FROM order_items oi WHERE oi.seller_listing_id IS NULL OR oi.seller_listing_id NOT IN (SELECT id FROM seller_listings WHERE id IS NOT NULL)) AS BIGINT) AS bad_rows
UNION ALL
SELECT 'order_unknown_status' AS rule, CAST((SELECT count(*) FROM channel_orders o WHERE o.order_status_id IS NULL OR o.order_status_id NOT IN (SELECT code_id FROM code_lists WHERE code_list = 'order_status')) AS BIGINT) AS bad_rows
UNION ALL
SELECT 'order_unknown_channel' AS rule, CAST((SELECT count(*) FROM channel_orders o WHERE o.sales_channel_id IS NULL OR o.sales_channel_id NOT IN (SELECT code_id FROM code_lists WHERE code_list = 'sales_channel')) AS BIGINT) AS bad_rows
UNION ALL
SELECT 'item_versioned' AS rule, CAST((SELECT count(*) FROM (SELECT order_item_id FROM (SELECT DISTINCT * FROM order_items) GROUP BY 1 HAVING count(*) > 1)) AS BIGINT) AS bad_rows
UNION ALL
SELECT 'item_exact_repeat' AS rule, CAST((SELECT (SELECT count(*) FROM order_items) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_items))) AS BIGINT) AS bad_rows
