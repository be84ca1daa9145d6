WITH l AS (SELECT i.inventory_id, pl.plant_name, p.criticality, i.current_stock, i.reorder_point,
                  i.safety_stock, i.days_of_stock, i.is_shortage_risk
           FROM fact_inventory_buffer i
JOIN dim_plants pl ON pl.plant_id = i.plant_id
JOIN dim_products p ON p.product_id = i.product_id)
SELECT l.*, CAST(greatest(max(reorder_point) OVER (), max(current_stock) OVER ()) AS INTEGER) AS axis_limit
FROM l
