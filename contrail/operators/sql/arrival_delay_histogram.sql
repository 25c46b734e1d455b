SELECT AIRLINE_ID, CAST(floor(((((CAST(floor(ARR_TIME / 100) * 60 + ARR_TIME % 100 AS INTEGER) - CAST(floor(CRS_ARR_TIME / 100) * 60 + CRS_ARR_TIME % 100 AS INTEGER)) + 720) % 1440 + 1440) % 1440 - 720) / 15) * 15 AS INTEGER) AS bucket, CAST(count(*) AS BIGINT) AS flights
FROM flights WHERE ARR_TIME IS NOT NULL AND CRS_ARR_TIME IS NOT NULL GROUP BY 1, 2
