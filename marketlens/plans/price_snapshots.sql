-- Distinct (place, date, price) reports and how often each repeats.
SELECT replace(geoid_sk, 'geoId/', '') AS geoid, reportdate, medianhomeprice,
       count(*)::BIGINT AS n_reports
FROM price_reports
GROUP BY ALL
