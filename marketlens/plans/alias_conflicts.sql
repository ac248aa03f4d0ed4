-- Towns listed under two or more different markets.
SELECT city, state, count(DISTINCT city_alt)::BIGINT AS n_aliases,
       min(city_alt) AS first_alias, max(city_alt) AS last_alias
FROM nearby_areas
WHERE city_alt IS NOT NULL AND city_alt <> ''
GROUP BY city, state
HAVING count(DISTINCT city_alt) >= 2
