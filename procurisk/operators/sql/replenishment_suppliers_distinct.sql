WITH inv AS (SELECT DISTINCT * FROM fact_inventory_buffer),
lines AS (SELECT * FROM inv i WHERE coalesce(i.current_stock < i.reorder_point, false)),
dl AS (SELECT product_id, supplier_id, count(*) AS deliveries
       FROM (SELECT DISTINCT * FROM fact_purchase_orders)
       WHERE status = 'Delivered' AND supplier_id IS NOT NULL GROUP BY product_id, supplier_id),
s AS (SELECT supplier_id, bool_or(coalesce(is_sole_source = 'Y', false)) AS sole,
             min(lead_time_days) AS lead_time_days
      FROM dim_suppliers GROUP BY supplier_id)
SELECT l.inventory_id, l.plant_id, l.product_id, l.current_stock, l.reorder_point,
       dl.supplier_id, dl.deliveries,
       CASE WHEN s.supplier_id IS NULL THEN NULL WHEN s.sole THEN 'Y' ELSE 'N' END AS is_sole_source,
       s.lead_time_days
FROM lines l LEFT JOIN dl ON dl.product_id = l.product_id
LEFT JOIN s ON s.supplier_id = dl.supplier_id
