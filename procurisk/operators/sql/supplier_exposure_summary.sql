WITH po AS (
  SELECT supplier_id, count(*) AS n, sum(total_value_usd) AS v,
         count(*) FILTER (WHERE on_time_delivery = 'N') AS late
  FROM (SELECT DISTINCT * FROM fact_purchase_orders) GROUP BY supplier_id
), sc AS (
  SELECT supplier_id, CAST(sign(sum(composite_score)) * ((2 * abs(CAST(sum(composite_score) * 100 AS HUGEINT)) * 100 + 100 * count(composite_score)) // (2 * 100 * count(composite_score))) AS DOUBLE) / 100 AS m
  FROM (SELECT DISTINCT * FROM fact_supplier_scorecard) GROUP BY supplier_id
), d AS (
  SELECT supplier_id, count(*) AS n, sum(financial_loss_usd) AS l
  FROM (SELECT DISTINCT * FROM fact_disruptions) GROUP BY supplier_id
), s AS (
  SELECT supplier_id, bool_or(coalesce(is_sole_source = 'Y', false)) AS sole
  FROM dim_suppliers GROUP BY supplier_id
)
SELECT s.supplier_id, coalesce(po.n, 0) AS orders,
       CAST(round(coalesce(po.v, 0) / 1e6, 2) AS DOUBLE) AS spend_usd_m,
       round(100.0 * po.late / po.n, 1) AS late_pct,
       sc.m AS avg_composite,
       coalesce(d.n, 0) AS disruptions,
       CAST(round(coalesce(d.l, 0) / 1e6, 2) AS DOUBLE) AS loss_usd_m,
       CASE WHEN s.sole THEN 'Y' ELSE 'N' END AS sole_source
FROM s
LEFT JOIN po ON po.supplier_id = s.supplier_id
LEFT JOIN sc ON sc.supplier_id = s.supplier_id
LEFT JOIN d ON d.supplier_id = s.supplier_id
