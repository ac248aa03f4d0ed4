-- Latest record of every listing, by arrival time.
SELECT sale_id, status, type, city, state, closed_date, recorded_at, sale_price
FROM (
  SELECT *, row_number() OVER (PARTITION BY sale_id ORDER BY recorded_at DESC) AS rn
  FROM home_sales
) t
WHERE rn = 1
