WITH uses AS (
  SELECT 'weekday' AS lookup, DAY_OF_WEEK AS code FROM flights
  UNION ALL SELECT 'month', MONTH FROM flights
  UNION ALL SELECT 'quarter', QUARTER FROM flights
  UNION ALL SELECT 'airline', AIRLINE_ID FROM flights
  UNION ALL SELECT 'airport', ORIGIN_AIRPORT_ID FROM flights
  UNION ALL SELECT 'airport', DEST_AIRPORT_ID FROM flights WHERE DEST_AIRPORT_ID IS DISTINCT FROM ORIGIN_AIRPORT_ID
), known AS (
  SELECT 'weekday' AS lookup, Code FROM weekday_codes
  UNION ALL SELECT 'month', Code FROM month_codes
  UNION ALL SELECT 'quarter', Code FROM quarter_codes
  UNION ALL SELECT 'airline', Code FROM airline_codes
  UNION ALL SELECT 'airport', Code FROM airport_codes
)
SELECT u.lookup, u.code, CAST(count(*) AS BIGINT) AS rows
FROM uses u
WHERE u.code IS NOT NULL AND NOT EXISTS (SELECT 1 FROM known k WHERE k.lookup = u.lookup AND k.Code = u.code)
GROUP BY u.lookup, u.code
