-- Price at the two report dates per place, paired, and the growth between them.
SELECT a.geoid,
       CASE WHEN a.pricepast IS NULL OR b.pricenow IS NULL THEN NULL
            WHEN a.pricepast = 0 THEN 0
            ELSE (b.pricenow - a.pricepast) / a.pricepast END::DOUBLE AS pricegrowth,
       a.pricepast, b.pricenow
FROM (SELECT DISTINCT replace(geoid_sk, 'geoId/', '') AS geoid, medianhomeprice AS pricepast
      FROM price_reports WHERE reportdate = DATE '2019-07-31') a
JOIN (SELECT DISTINCT replace(geoid_sk, 'geoId/', '') AS geoid, medianhomeprice AS pricenow
      FROM price_reports WHERE reportdate = DATE '2025-07-31') b
  ON a.geoid = b.geoid
