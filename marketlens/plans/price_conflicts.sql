-- Place-dates with two or more different non-NULL prices.
SELECT replace(geoid_sk, 'geoId/', '') AS geoid, reportdate,
       count(DISTINCT medianhomeprice)::BIGINT AS n_prices,
       min(medianhomeprice) AS min_price, max(medianhomeprice) AS max_price
FROM price_reports
WHERE medianhomeprice IS NOT NULL
GROUP BY 1, 2
HAVING count(DISTINCT medianhomeprice) >= 2
