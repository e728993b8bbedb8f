--with-silver
known_orders AS (SELECT id, bool_or(id IN (SELECT id FROM silver_orders)) AS kept FROM store_orders GROUP BY id),
known_items AS (SELECT DISTINCT id FROM silver_items),
checked AS (
  SELECT d.OrderId, d.ItemId, d.Quantity,
         list_filter([
           CASE WHEN d.OrderId IS NULL THEN 'missing_order_id' END,
           CASE WHEN d.ItemId IS NULL THEN 'missing_item_id' END,
           CASE WHEN d.Quantity IS NULL THEN 'missing_quantity' END,
           CASE WHEN d.Quantity <= 0 THEN 'non_positive_quantity' END,
           CASE WHEN d.OrderId IS NOT NULL AND o.id IS NULL THEN 'unknown_order' END,
           CASE WHEN NOT o.kept THEN 'dropped_order' END,
           CASE WHEN d.ItemId IS NOT NULL AND i.id IS NULL THEN 'unknown_item' END
         ], lambda r: r IS NOT NULL) AS reasons
  FROM order_details d
  LEFT JOIN known_orders o ON o.id = d.OrderId
  LEFT JOIN known_items i ON i.id = d.ItemId
)
SELECT OrderId, ItemId, Quantity, reasons FROM checked WHERE len(reasons) > 0
