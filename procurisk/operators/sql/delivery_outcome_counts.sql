SELECT CAST(is_late AS INTEGER) AS is_late, count(*) AS orders FROM (SELECT o.*, s.category, CASE WHEN o.on_time_delivery = 'N' THEN 1 ELSE 0 END AS is_late
  FROM (SELECT DISTINCT * FROM fact_purchase_orders) o
  LEFT JOIN (SELECT DISTINCT * FROM dim_suppliers) s ON s.supplier_id = o.supplier_id) GROUP BY is_late
