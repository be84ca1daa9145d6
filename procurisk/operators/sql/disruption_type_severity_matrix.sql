SELECT disruption_type,
       count(*) FILTER (WHERE severity = 'Low') AS low,
       count(*) FILTER (WHERE severity = 'Medium') AS medium,
       count(*) FILTER (WHERE severity = 'High') AS high,
       count(*) FILTER (WHERE severity = 'Critical') AS critical
FROM (SELECT DISTINCT * FROM fact_disruptions)
WHERE disruption_type IS NOT NULL AND severity IS NOT NULL
GROUP BY disruption_type
