WITH RECURSIVE e AS (SELECT * FROM fact_supplier_network
                     WHERE source_supplier_id IS NOT NULL AND target_supplier_id IS NOT NULL),
walk(hop, nodes, end_node, dependency_type, flow) AS (
  SELECT 1, [source_supplier_id, target_supplier_id], target_supplier_id, dependency_type, annual_flow_usd
  FROM e WHERE is_critical_path = 'Y' AND target_supplier_id <> source_supplier_id
  UNION ALL
  SELECT w.hop + 1, list_append(w.nodes, e.target_supplier_id), e.target_supplier_id,
         e.dependency_type, e.annual_flow_usd
  FROM walk w JOIN e ON e.source_supplier_id = w.end_node
  WHERE w.hop < 4 AND NOT list_contains(w.nodes, e.target_supplier_id))
SELECT nodes[1] AS root, CAST(hop AS INTEGER) AS hop, nodes, array_to_string(nodes, ' -> ') AS path,
       end_node, dependency_type, CASE WHEN flow IS NULL THEN NULL ELSE CAST(sign((flow) * 100) * ((2 * abs(CAST((flow) * 100 AS HUGEINT)) * 100 + (100000000)) // (2 * (100000000))) AS DOUBLE) / 100 END AS flow_usd_m
FROM walk
