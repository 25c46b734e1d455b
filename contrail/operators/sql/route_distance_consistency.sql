SELECT ORIGIN_AIRPORT_ID, DEST_AIRPORT_ID, CAST(count(DISTINCT DISTANCE) AS BIGINT) AS "values",
       min(DISTANCE) AS min_distance, max(DISTANCE) AS max_distance, CAST(count(*) AS BIGINT) AS rows
FROM flights WHERE DISTANCE IS NOT NULL GROUP BY 1, 2 HAVING count(DISTINCT DISTANCE) >= 2
