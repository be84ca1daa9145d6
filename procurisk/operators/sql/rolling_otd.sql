WITH w AS (
  SELECT score_id, supplier_id, fiscal_year, quarter, otd_score,
         sum(otd_score) OVER win AS s, count(otd_score) OVER win AS c
  FROM fact_supplier_scorecard
  WINDOW win AS (PARTITION BY supplier_id ORDER BY fiscal_year ASC NULLS LAST, quarter ASC NULLS LAST,
                 score_id ASC NULLS LAST ROWS BETWEEN 3 PRECEDING AND CURRENT ROW))
SELECT score_id, supplier_id, fiscal_year, quarter, otd_score,
       CASE WHEN c = 0 THEN NULL ELSE CAST(sign(s * 100) * ((2 * abs(CAST(s * 100 AS HUGEINT)) * 100 + (c * 100)) // (2 * (c * 100))) AS DOUBLE) / 100 END AS rolling_4q_otd,
       CASE WHEN c = 0 OR otd_score IS NULL THEN NULL
            ELSE CAST(sign(otd_score * 100 * c - s * 100) * ((2 * abs(CAST(otd_score * 100 * c - s * 100 AS HUGEINT)) * 100 + (c * 100)) // (2 * (c * 100))) AS DOUBLE) / 100 + 0.0 END AS deviation
FROM w
