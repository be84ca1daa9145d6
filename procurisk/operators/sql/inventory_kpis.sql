WITH l AS (SELECT i.*, p.criticality FROM fact_inventory_buffer i
JOIN dim_plants pl ON pl.plant_id = i.plant_id
JOIN dim_products p ON p.product_id = i.product_id),
m AS (SELECT days_of_stock AS v, row_number() OVER (ORDER BY days_of_stock) AS r, count(*) OVER () AS n
      FROM l WHERE days_of_stock IS NOT NULL),
med AS (SELECT sum(v) AS s, count(*) AS c FROM m WHERE r IN ((n + 1) // 2, (n + 2) // 2))
SELECT count(*) AS total_sku_lines,
       count(*) FILTER (WHERE coalesce(current_stock < reorder_point, false)) AS below_reorder,
       count(*) FILTER (WHERE is_shortage_risk = 'Y') AS shortage_risk_flagged,
       (SELECT CASE WHEN c = 0 THEN NULL ELSE CAST(sign(s * 10) * (CASE WHEN 2 * ((abs(CAST(s * 10 AS HUGEINT)) * 10) - ((abs(CAST(s * 10 AS HUGEINT)) * 10) // (c * 10)) * (c * 10)) > (c * 10) OR (2 * ((abs(CAST(s * 10 AS HUGEINT)) * 10) - ((abs(CAST(s * 10 AS HUGEINT)) * 10) // (c * 10)) * (c * 10)) = (c * 10) AND ((abs(CAST(s * 10 AS HUGEINT)) * 10) // (c * 10)) % 2 = 1) THEN ((abs(CAST(s * 10 AS HUGEINT)) * 10) // (c * 10)) + 1 ELSE ((abs(CAST(s * 10 AS HUGEINT)) * 10) // (c * 10)) END) AS DOUBLE) / 10 END FROM med) AS median_days_of_stock,
       CAST(min(days_of_stock) AS DOUBLE) AS min_days_of_stock,
       count(*) FILTER (WHERE coalesce(current_stock < reorder_point, false)
                        AND criticality IN ('High', 'Critical')) AS critical_below_reorder
FROM l
