SELECT src_file, CAST(loaded_at AS TIMESTAMP) AS loaded_at, QUARTER, MONTH, DAY_OF_WEEK, FL_DATE, AIRLINE_ID, CARRIER, TAIL_NUM, FL_NUM,
       ORIGIN_AIRPORT_ID, ORIGIN, DEST_AIRPORT_ID, DEST, CRS_DEP_TIME, DEP_TIME, TAXI_OUT, WHEELS_OFF, WHEELS_ON, TAXI_IN,
       CRS_ARR_TIME, ARR_TIME, DISTANCE, CASE WHEN CRS_DEP_TIME > 100 THEN CAST(floor(CRS_DEP_TIME / 100) AS FLOAT) + CAST(CAST(CRS_DEP_TIME % 100 AS DOUBLE) / 60 AS FLOAT) ELSE CAST(CAST(CRS_DEP_TIME AS DOUBLE) / 60 AS FLOAT) END AS CRS_Dep_Time_f
FROM flights
