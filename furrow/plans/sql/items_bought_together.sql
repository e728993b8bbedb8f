--with-silver
held AS (
  SELECT DISTINCT d.order_id, d.item_id FROM silver_order_details d JOIN silver_orders o ON d.order_id = o.id
  WHERE d.item_id IS NOT NULL
),
orders_of AS (SELECT item_id, count(*) AS n FROM held GROUP BY item_id),
pairs AS (
  SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS orders_both
  FROM held a JOIN held b ON a.order_id = b.order_id AND a.item_id < b.item_id GROUP BY ALL
)
SELECT item_a, item_b, orders_both, a.n AS orders_a, b.n AS orders_b, orders_both / sqrt(a.n * b.n) AS similarity
FROM pairs JOIN orders_of a ON a.item_id = item_a JOIN orders_of b ON b.item_id = item_b
