-- Closing-date span and size of the cleaned sales.
SELECT min(closed_date) AS first_closed, max(closed_date) AS last_closed, count(*)::BIGINT AS sales
FROM sales_clean
