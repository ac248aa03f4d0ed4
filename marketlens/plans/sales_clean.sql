-- Qualifying sales rolled into their market through the cleaned alias lookup.
SELECT q.sale_id, q.source_city, coalesce(a.city_alt, q.source_city) AS city, q.state,
       q.closed_date, a.city_alt IS NOT NULL AS aliased
FROM qualifying_sales q
LEFT JOIN alias_lookup a ON a.city = q.source_city AND a.state = q.state
