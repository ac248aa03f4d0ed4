-- Cleaned sales moved by the alias lookup, and how many markets gained rows.
SELECT count(*)::BIGINT AS rows,
       count_if(aliased)::BIGINT AS reassigned,
       count(DISTINCT CASE WHEN aliased THEN (city, state) END)::BIGINT AS markets_gaining
FROM sales_clean
