-- Qualifying sales per market city, for cities with at least six.
SELECT city, state, count(*)::BIGINT AS sales
FROM sales_clean
GROUP BY city, state
HAVING count(*) >= 6
