-- The target through the raw alias lookup, where a town listed twice counts twice.
SELECT city, state, count(*)::BIGINT AS sales
FROM (
  SELECT CASE WHEN n.city_alt IS NOT NULL AND n.city_alt <> '' THEN n.city_alt
              ELSE q.source_city END AS city,
         q.state
  FROM qualifying_sales q
  LEFT JOIN nearby_areas n ON n.city = q.source_city AND n.state = q.state
) t
GROUP BY city, state
HAVING count(*) >= 6
