-- upsert_order_items: DuckDB statement over the raw tables, used to check the Spark job.
SELECT order_item_id, order_id, seller_listing_id, currency_id, quantity, initial_quantity, item_price, initial_item_price, item_promotion_discount, created_at, updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY order_item_id ORDER BY updated_at DESC, created_at DESC, quantity ASC NULLS FIRST, item_price ASC NULLS FIRST,
    order_id ASC NULLS LAST, seller_listing_id ASC NULLS LAST, currency_id ASC NULLS LAST, initial_quantity ASC NULLS LAST,
    initial_item_price ASC NULLS LAST, item_promotion_discount ASC NULLS LAST) AS rn FROM order_items
) WHERE rn = 1
