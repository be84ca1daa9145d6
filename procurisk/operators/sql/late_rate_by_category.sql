SELECT category, count(*) AS pos, CAST(sum(is_late) AS BIGINT) AS late,
       CASE WHEN (count(*)) = 0 THEN NULL ELSE CAST(sign((sum(is_late)) * 100) * (CASE WHEN 2 * ((abs(CAST((sum(is_late)) * 100 AS HUGEINT)) * 10) - ((abs(CAST((sum(is_late)) * 100 AS HUGEINT)) * 10) // (count(*))) * (count(*))) > (count(*)) OR (2 * ((abs(CAST((sum(is_late)) * 100 AS HUGEINT)) * 10) - ((abs(CAST((sum(is_late)) * 100 AS HUGEINT)) * 10) // (count(*))) * (count(*))) = (count(*)) AND ((abs(CAST((sum(is_late)) * 100 AS HUGEINT)) * 10) // (count(*))) % 2 = 1) THEN ((abs(CAST((sum(is_late)) * 100 AS HUGEINT)) * 10) // (count(*))) + 1 ELSE ((abs(CAST((sum(is_late)) * 100 AS HUGEINT)) * 10) // (count(*))) END) AS DOUBLE) / 10 END AS late_pct,
       CAST(coalesce(sum(total_value_usd), 0) AS DOUBLE) AS value
FROM (SELECT o.*, s.category, CASE WHEN o.on_time_delivery = 'N' THEN 1 ELSE 0 END AS is_late
  FROM (SELECT DISTINCT * FROM fact_purchase_orders) o
  LEFT JOIN (SELECT DISTINCT * FROM dim_suppliers) s ON s.supplier_id = o.supplier_id) WHERE category IS NOT NULL GROUP BY category
