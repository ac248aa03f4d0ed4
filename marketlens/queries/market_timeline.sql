-- Monthly sales, permits and home prices of each market, for a dashboard.
-- Views: markets, clean sales, approved permits, and price reports with their geoid.
WITH events AS (
    SELECT m.geoid, s.closed_date AS day, 1 AS sales, 0 AS permits, CAST(NULL AS DOUBLE) AS price
    FROM {sales} s JOIN {markets} m ON s.city = m.city AND s.state = m.state
    UNION ALL
    SELECT city_geoid, permitdate, 0, 1, NULL FROM {permits}
    UNION ALL
    SELECT geoid, reportdate, 0, 0, medianhomeprice FROM {prices} WHERE medianhomeprice IS NOT NULL
), months AS (
    SELECT geoid, CAST(trunc(day, 'MM') AS DATE) AS month, sum(sales) AS sales, sum(permits) AS permits,
           min(price) AS price_low, max(price) AS price_high
    FROM events WHERE day IS NOT NULL
    GROUP BY ALL
)
SELECT geoid, month, sales, permits, price_low, price_high
FROM months LEFT SEMI JOIN {markets} USING (geoid)
