SELECT * FROM (
  SELECT disruption_type, severity, count(*) AS events,
         CASE WHEN sum(financial_loss_usd) IS NULL THEN NULL ELSE CAST(sign((sum(financial_loss_usd)) * 100) * ((2 * abs(CAST((sum(financial_loss_usd)) * 100 AS HUGEINT)) * 100 + (100000000)) // (2 * (100000000))) AS DOUBLE) / 100 END AS loss_musd,
         CASE WHEN count(duration_days) = 0 THEN NULL ELSE CAST(sign(sum(duration_days) * 1) * ((2 * abs(CAST(sum(duration_days) * 1 AS HUGEINT)) * 1 + (count(duration_days) * 1)) // (2 * (count(duration_days) * 1))) AS DOUBLE) / 1 END AS avg_duration_days,
         count(*) FILTER (WHERE is_resolved = 'Y') AS resolved
  FROM fact_disruptions GROUP BY disruption_type, severity)
ORDER BY loss_musd DESC NULLS LAST, disruption_type ASC NULLS LAST, severity ASC NULLS LAST
LIMIT 20
