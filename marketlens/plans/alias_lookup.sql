-- One alias per town: keys with exactly one distinct non-empty alias.
SELECT city, state, min(city_alt) AS city_alt
FROM nearby_areas
WHERE city_alt IS NOT NULL AND city_alt <> ''
GROUP BY city, state
HAVING count(DISTINCT city_alt) = 1
