WITH b AS (SELECT * FROM (VALUES ('Low', 1), ('Medium', 2), ('High', 3)) t(risk_band, o))
SELECT b.risk_band, count(s.risk_band) AS suppliers
FROM b LEFT JOIN (SELECT DISTINCT * FROM dim_suppliers) s ON s.risk_band = b.risk_band
GROUP BY b.risk_band
