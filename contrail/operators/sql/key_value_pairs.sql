SELECT AIRLINE_ID, CAST(1 AS INTEGER) AS value FROM flights
