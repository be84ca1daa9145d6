WITH po AS (SELECT plant_id, count(*) AS n, sum(total_value_usd) AS v,
                   count(*) FILTER (WHERE on_time_delivery = 'N') AS late
            FROM fact_purchase_orders WHERE plant_id IS NOT NULL GROUP BY plant_id),
inv AS (SELECT plant_id, count(*) AS n,
               count(*) FILTER (WHERE coalesce(current_stock < reorder_point, false)) AS below,
               count(*) FILTER (WHERE is_shortage_risk = 'Y') AS flag
        FROM fact_inventory_buffer WHERE plant_id IS NOT NULL GROUP BY plant_id)
SELECT pl.plant_id, pl.plant_name, pl.continent, coalesce(po.n, 0) AS orders,
       CASE WHEN coalesce(po.v, 0) IS NULL THEN NULL ELSE CAST(sign((coalesce(po.v, 0)) * 100) * ((2 * abs(CAST((coalesce(po.v, 0)) * 100 AS HUGEINT)) * 100 + (100000000)) // (2 * (100000000))) AS DOUBLE) / 100 END AS spend_usd_m,
       CASE WHEN po.n IS NULL THEN NULL ELSE CASE WHEN (po.n) = 0 THEN NULL ELSE CAST(sign((po.late) * 100) * ((2 * abs(CAST((po.late) * 100 AS HUGEINT)) * 10 + (po.n)) // (2 * (po.n))) AS DOUBLE) / 10 END END AS late_pct,
       coalesce(inv.n, 0) AS inventory_lines, coalesce(inv.below, 0) AS below_reorder,
       coalesce(inv.flag, 0) AS shortage_flagged
FROM dim_plants pl LEFT JOIN po ON po.plant_id = pl.plant_id LEFT JOIN inv ON inv.plant_id = pl.plant_id
