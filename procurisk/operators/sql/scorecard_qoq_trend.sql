WITH t AS (
  SELECT score_id, supplier_id, fiscal_year, quarter, composite_score,
         lag(composite_score) OVER (PARTITION BY supplier_id
             ORDER BY fiscal_year NULLS LAST, quarter NULLS LAST, score_id NULLS LAST) AS prev_qtr
  FROM fact_supplier_scorecard
)
SELECT score_id, supplier_id, fiscal_year, quarter, composite_score, prev_qtr,
       CAST(round(composite_score - prev_qtr, 2) AS DOUBLE) AS qoq_change,
       CASE WHEN composite_score - prev_qtr < -5 THEN 'Declining Fast'
            WHEN composite_score - prev_qtr < 0 THEN 'Slight Decline'
            WHEN composite_score - prev_qtr > 5 THEN 'Improving Fast'
            ELSE 'Stable' END AS trend
FROM t
