SELECT ORIGIN_AIRPORT_ID, CAST(count(*) AS BIGINT) AS flights, CAST(count(TAXI_OUT) AS BIGINT) AS taxi_n,
       avg(TAXI_OUT) AS avg_taxi_out, max(TAXI_OUT) AS max_taxi_out,
       CASE WHEN count(TAXI_OUT) > 0 THEN CAST(count(*) FILTER (WHERE TAXI_OUT > 30) AS DOUBLE) / count(TAXI_OUT) END AS p_long
FROM flights GROUP BY 1
