-- Sales passing the status, type and date filters, with the town trimmed.
SELECT *
FROM (
  SELECT s.*,
         regexp_replace(replace(city, chr(65533), ''), '^[\t\n\x0B\f\r \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS source_city
  FROM home_sales s
  WHERE (status IS DISTINCT FROM 'Cancelled')
    AND regexp_matches(type, 'Residential|Regular')
    AND closed_date >= TIMESTAMP '2000-01-01 00:00:00'
) t
WHERE source_city IS NOT NULL AND source_city <> '' AND state IS NOT NULL
