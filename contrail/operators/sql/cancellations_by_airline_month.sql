SELECT AIRLINE_ID, MONTH, CAST(count(*) AS BIGINT) AS flights,
       CAST(count(*) FILTER (WHERE DEP_TIME IS NULL) AS BIGINT) AS cancelled,
       CAST(count(*) FILTER (WHERE DEP_TIME IS NOT NULL AND ARR_TIME IS NULL) AS BIGINT) AS diverted,
       CAST(count(*) FILTER (WHERE DEP_TIME IS NULL) AS DOUBLE) / count(*) AS cancel_rate
FROM flights GROUP BY AIRLINE_ID, MONTH
