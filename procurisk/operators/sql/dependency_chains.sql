WITH RECURSIVE walk(root, hop, path, end_node, dependency_type, flow) AS (
  SELECT source_supplier_id, 1, source_supplier_id, target_supplier_id, dependency_type, annual_flow_usd
  FROM fact_supplier_network WHERE is_critical_path = 'Y'
  UNION ALL
  SELECT w.root, w.hop + 1, w.path || ' -> ' || n.target_supplier_id, n.target_supplier_id,
         n.dependency_type, n.annual_flow_usd
  FROM walk w JOIN fact_supplier_network n ON n.source_supplier_id = w.end_node
  WHERE w.hop < 4 AND NOT contains(w.path, n.target_supplier_id))
SELECT root, CAST(hop AS INTEGER) AS hop, path, end_node, dependency_type,
       CASE WHEN flow IS NULL THEN NULL ELSE CAST(sign((flow) * 100) * ((2 * abs(CAST((flow) * 100 AS HUGEINT)) * 100 + (100000000)) // (2 * (100000000))) AS DOUBLE) / 100 END AS flow_usd_m
FROM walk
