SELECT CRS_DEP_TIME, CASE WHEN CRS_DEP_TIME > 100 THEN CAST(floor(CRS_DEP_TIME / 100) AS FLOAT) + CAST(CAST(CRS_DEP_TIME % 100 AS DOUBLE) / 60 AS FLOAT) ELSE CAST(CAST(CRS_DEP_TIME AS DOUBLE) / 60 AS FLOAT) END AS CRS_Dep_Time_f, CASE WHEN DEP_TIME > 100 THEN CAST(floor(DEP_TIME / 100) AS FLOAT) + CAST(CAST(DEP_TIME % 100 AS DOUBLE) / 60 AS FLOAT) ELSE CAST(CAST(DEP_TIME AS DOUBLE) / 60 AS FLOAT) END AS Dep_Time_f,
       CASE WHEN WHEELS_OFF > 100 THEN CAST(floor(WHEELS_OFF / 100) AS FLOAT) + CAST(CAST(WHEELS_OFF % 100 AS DOUBLE) / 60 AS FLOAT) ELSE CAST(CAST(WHEELS_OFF AS DOUBLE) / 60 AS FLOAT) END AS Wheels_Off_f, CASE WHEN WHEELS_ON > 100 THEN CAST(floor(WHEELS_ON / 100) AS FLOAT) + CAST(CAST(WHEELS_ON % 100 AS DOUBLE) / 60 AS FLOAT) ELSE CAST(CAST(WHEELS_ON AS DOUBLE) / 60 AS FLOAT) END AS Wheels_On_f,
       CASE WHEN CRS_ARR_TIME > 100 THEN CAST(floor(CRS_ARR_TIME / 100) AS FLOAT) + CAST(CAST(CRS_ARR_TIME % 100 AS DOUBLE) / 60 AS FLOAT) ELSE CAST(CAST(CRS_ARR_TIME AS DOUBLE) / 60 AS FLOAT) END AS CRS_Arr_Time_f, CASE WHEN ARR_TIME > 100 THEN CAST(floor(ARR_TIME / 100) AS FLOAT) + CAST(CAST(ARR_TIME % 100 AS DOUBLE) / 60 AS FLOAT) ELSE CAST(CAST(ARR_TIME AS DOUBLE) / 60 AS FLOAT) END AS Arr_Time_f
FROM flights
