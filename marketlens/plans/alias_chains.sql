-- Aliases whose target town is itself aliased.
SELECT a.city, a.state, a.city_alt, b.city_alt AS next_alias
FROM alias_lookup a JOIN alias_lookup b ON a.city_alt = b.city AND a.state = b.state
