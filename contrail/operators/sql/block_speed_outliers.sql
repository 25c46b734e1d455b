WITH s AS (
  SELECT ORIGIN_AIRPORT_ID, DEST_AIRPORT_ID, FL_DATE, AIRLINE_ID, FL_NUM, DISTANCE / ((CASE WHEN (CAST(floor(WHEELS_ON / 100) * 60 + WHEELS_ON % 100 AS INTEGER) - CAST(floor(WHEELS_OFF / 100) * 60 + WHEELS_OFF % 100 AS INTEGER)) < 0 THEN (CAST(floor(WHEELS_ON / 100) * 60 + WHEELS_ON % 100 AS INTEGER) - CAST(floor(WHEELS_OFF / 100) * 60 + WHEELS_OFF % 100 AS INTEGER)) + 1440 ELSE (CAST(floor(WHEELS_ON / 100) * 60 + WHEELS_ON % 100 AS INTEGER) - CAST(floor(WHEELS_OFF / 100) * 60 + WHEELS_OFF % 100 AS INTEGER)) END) / 60.0) AS speed
  FROM flights WHERE WHEELS_ON IS NOT NULL AND WHEELS_OFF IS NOT NULL AND DISTANCE IS NOT NULL AND (CASE WHEN (CAST(floor(WHEELS_ON / 100) * 60 + WHEELS_ON % 100 AS INTEGER) - CAST(floor(WHEELS_OFF / 100) * 60 + WHEELS_OFF % 100 AS INTEGER)) < 0 THEN (CAST(floor(WHEELS_ON / 100) * 60 + WHEELS_ON % 100 AS INTEGER) - CAST(floor(WHEELS_OFF / 100) * 60 + WHEELS_OFF % 100 AS INTEGER)) + 1440 ELSE (CAST(floor(WHEELS_ON / 100) * 60 + WHEELS_ON % 100 AS INTEGER) - CAST(floor(WHEELS_OFF / 100) * 60 + WHEELS_OFF % 100 AS INTEGER)) END) <> 0
), r AS (
  SELECT ORIGIN_AIRPORT_ID, DEST_AIRPORT_ID, count(*) AS n, avg(speed) AS mu, stddev_samp(speed) AS sd FROM s GROUP BY 1, 2
)
SELECT s.ORIGIN_AIRPORT_ID, s.DEST_AIRPORT_ID, s.FL_DATE, s.AIRLINE_ID, s.FL_NUM, s.speed, (s.speed - r.mu) / r.sd AS z
FROM s JOIN r ON s.ORIGIN_AIRPORT_ID = r.ORIGIN_AIRPORT_ID AND s.DEST_AIRPORT_ID = r.DEST_AIRPORT_ID
WHERE r.n >= 3 AND r.sd > 0 AND abs(s.speed - r.mu) > 3 * r.sd
