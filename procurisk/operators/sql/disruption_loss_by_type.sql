SELECT disruption_type, count(*) AS events,
       CAST(sign(coalesce(sum(financial_loss_usd), 0) * 100) * (CASE WHEN 2 * ((abs(CAST(coalesce(sum(financial_loss_usd), 0) * 100 AS HUGEINT)) * 1) - ((abs(CAST(coalesce(sum(financial_loss_usd), 0) * 100 AS HUGEINT)) * 1) // (100)) * (100)) > (100) OR (2 * ((abs(CAST(coalesce(sum(financial_loss_usd), 0) * 100 AS HUGEINT)) * 1) - ((abs(CAST(coalesce(sum(financial_loss_usd), 0) * 100 AS HUGEINT)) * 1) // (100)) * (100)) = (100) AND ((abs(CAST(coalesce(sum(financial_loss_usd), 0) * 100 AS HUGEINT)) * 1) // (100)) % 2 = 1) THEN ((abs(CAST(coalesce(sum(financial_loss_usd), 0) * 100 AS HUGEINT)) * 1) // (100)) + 1 ELSE ((abs(CAST(coalesce(sum(financial_loss_usd), 0) * 100 AS HUGEINT)) * 1) // (100)) END) AS DOUBLE) / 1 AS loss_usd,
       CAST(sign(coalesce(sum(financial_loss_usd), 0) * 100) * (CASE WHEN 2 * ((abs(CAST(coalesce(sum(financial_loss_usd), 0) * 100 AS HUGEINT)) * 10) - ((abs(CAST(coalesce(sum(financial_loss_usd), 0) * 100 AS HUGEINT)) * 10) // (100000000)) * (100000000)) > (100000000) OR (2 * ((abs(CAST(coalesce(sum(financial_loss_usd), 0) * 100 AS HUGEINT)) * 10) - ((abs(CAST(coalesce(sum(financial_loss_usd), 0) * 100 AS HUGEINT)) * 10) // (100000000)) * (100000000)) = (100000000) AND ((abs(CAST(coalesce(sum(financial_loss_usd), 0) * 100 AS HUGEINT)) * 10) // (100000000)) % 2 = 1) THEN ((abs(CAST(coalesce(sum(financial_loss_usd), 0) * 100 AS HUGEINT)) * 10) // (100000000)) + 1 ELSE ((abs(CAST(coalesce(sum(financial_loss_usd), 0) * 100 AS HUGEINT)) * 10) // (100000000)) END) AS DOUBLE) / 10 AS loss_usd_m
FROM (SELECT DISTINCT * FROM fact_disruptions)
WHERE disruption_type IS NOT NULL GROUP BY disruption_type
