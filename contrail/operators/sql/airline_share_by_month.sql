WITH c AS (SELECT MONTH, AIRLINE_ID, CAST(count(*) AS BIGINT) AS flights FROM flights WHERE MONTH IS NOT NULL GROUP BY MONTH, AIRLINE_ID)
SELECT MONTH, AIRLINE_ID, flights, CAST(flights AS DOUBLE) / sum(flights) OVER (PARTITION BY MONTH) AS share FROM c
