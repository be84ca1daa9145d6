SELECT inventory_id, plant_id, product_id, days_of_stock,
       CAST(ntile(4) OVER (PARTITION BY plant_id ORDER BY days_of_stock ASC NULLS LAST,
                           inventory_id ASC NULLS LAST) AS INTEGER) AS stock_quartile,
       CASE WHEN count(*) OVER (PARTITION BY plant_id) <= 1 THEN 0.0
            ELSE (rank() OVER (PARTITION BY plant_id ORDER BY days_of_stock ASC NULLS LAST) - 1)::DOUBLE
                 / (count(*) OVER (PARTITION BY plant_id) - 1) END AS pct_rank
FROM fact_inventory_buffer
