SELECT CAST(row_number() OVER (ORDER BY disruption_type COLLATE "C") AS INTEGER) AS disruption_type_key,
       disruption_type
FROM (SELECT DISTINCT disruption_type FROM fact_disruptions WHERE disruption_type IS NOT NULL)
