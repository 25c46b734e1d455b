WITH moves AS (
  SELECT airport_id, CAST(sum(dep) AS BIGINT) AS departures, CAST(sum(arr) AS BIGINT) AS arrivals FROM (
    SELECT ORIGIN_AIRPORT_ID AS airport_id, 1 AS dep, 0 AS arr FROM flights
    UNION ALL SELECT DEST_AIRPORT_ID, 0, 1 FROM flights) u
  WHERE airport_id IS NOT NULL GROUP BY airport_id
)
SELECT m.airport_id, a.Description AS name, departures, arrivals, departures + arrivals AS movements,
       CAST(rank() OVER (ORDER BY departures + arrivals DESC) AS INTEGER) AS rank
FROM moves m LEFT JOIN airport_codes a ON m.airport_id = a.Code
