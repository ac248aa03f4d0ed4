-- The target from the rows that had arrived by the cut-off time.
SELECT c.city, c.state, count(*)::BIGINT AS sales
FROM (
  SELECT coalesce(a.city_alt, q.source_city) AS city, q.state
  FROM qualifying_sales q
  LEFT JOIN alias_lookup a ON a.city = q.source_city AND a.state = q.state
  WHERE q.recorded_at <= TIMESTAMP '2024-12-31 23:59:59.999999'
) c
GROUP BY c.city, c.state
HAVING count(*) >= 6
