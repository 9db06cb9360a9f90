-- order_items_on: DuckDB statement over the raw tables, used to check the Spark job.
SELECT order_item_id, order_id, seller_listing_id, currency_id, quantity, initial_quantity, item_price, initial_item_price, item_promotion_discount, created_at, updated_at FROM order_items WHERE created_at >= TIMESTAMP '2026-06-09' AND created_at < TIMESTAMP '2026-06-10'
