SELECT pl.plant_name, count(*) FILTER (WHERE coalesce(i.current_stock < i.reorder_point, false)) AS below_reorder,
       count(*) FILTER (WHERE i.is_shortage_risk = 'Y') AS shortage_risk, count(*) AS total_skus
FROM fact_inventory_buffer i JOIN dim_plants pl ON pl.plant_id = i.plant_id
GROUP BY pl.plant_name
