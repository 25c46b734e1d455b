SELECT AIRLINE_ID, CAST(count(*) AS BIGINT) AS count FROM flights GROUP BY AIRLINE_ID
