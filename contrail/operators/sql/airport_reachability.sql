-- Breadth-first reach from the airport with the most departures (smallest id on ties).
WITH RECURSIVE hub AS (
  SELECT ORIGIN_AIRPORT_ID AS airport_id FROM flights
  GROUP BY ORIGIN_AIRPORT_ID ORDER BY count(*) DESC, ORIGIN_AIRPORT_ID LIMIT 1
), edges AS (
  SELECT DISTINCT ORIGIN_AIRPORT_ID AS src, DEST_AIRPORT_ID AS dst FROM flights
), n AS (
  SELECT count(*) AS airports FROM (SELECT ORIGIN_AIRPORT_ID FROM flights UNION SELECT DEST_AIRPORT_ID FROM flights)
), walk(airport_id, hops) AS (
  SELECT airport_id, 0 FROM hub
  UNION
  SELECT e.dst, w.hops + 1 FROM walk w JOIN edges e ON e.src = w.airport_id
  WHERE w.hops + 1 < (SELECT airports FROM n)
)
SELECT airport_id, CAST(min(hops) AS INTEGER) AS hops FROM walk GROUP BY airport_id
