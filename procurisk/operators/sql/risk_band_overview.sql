WITH sc AS (
  SELECT supplier_id, avg(composite_score) AS m FROM fact_supplier_scorecard GROUP BY supplier_id
), d AS (
  SELECT supplier_id, count(*) AS n, sum(financial_loss_usd) AS l
  FROM fact_disruptions GROUP BY supplier_id
)
SELECT s.risk_band, count(DISTINCT s.supplier_id) AS suppliers,
       round(avg(sc.m), 1) AS avg_scorecard,
       CAST(sum(d.n) AS BIGINT) AS total_disruptions,
       CAST(round(sum(d.l) / 1e6, 1) AS DOUBLE) AS total_loss_musd
FROM dim_suppliers s
LEFT JOIN sc ON sc.supplier_id = s.supplier_id
LEFT JOIN d ON d.supplier_id = s.supplier_id
GROUP BY s.risk_band
