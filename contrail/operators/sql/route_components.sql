-- Smallest airport id reachable from each airport over routes taken in either direction.
WITH RECURSIVE edges AS (
  SELECT ORIGIN_AIRPORT_ID AS src, DEST_AIRPORT_ID AS dst FROM flights
  UNION SELECT DEST_AIRPORT_ID, ORIGIN_AIRPORT_ID FROM flights
), nodes AS (
  SELECT ORIGIN_AIRPORT_ID AS airport_id FROM flights UNION SELECT DEST_AIRPORT_ID FROM flights
), walk(airport_id, reach) AS (
  SELECT airport_id, airport_id FROM nodes
  UNION
  SELECT w.airport_id, e.dst FROM walk w JOIN edges e ON e.src = w.reach
)
SELECT airport_id, CAST(min(reach) AS INTEGER) AS component FROM walk GROUP BY airport_id
