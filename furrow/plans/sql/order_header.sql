--with-silver
joined AS (
  SELECT o.id AS o_id, o.customer_id AS o_customer_id, o.created_on AS o_created_on,
         o.address_id AS o_address_id, o.delivery_date AS o_delivery_date, o.delivered_on AS o_delivered_on,
         a.created_on AS a_created_on, a.city AS a_city, a.state AS a_state, a.country AS a_country,
         a.addressline AS a_addressline, c.type AS c_type, c.status AS c_status, c.created_on AS c_created_on
  FROM silver_orders o JOIN silver_addresses a ON a.id = o.address_id
  JOIN silver_customers c ON c.id = o.customer_id)
SELECT * FROM joined ORDER BY o_id LIMIT 1
