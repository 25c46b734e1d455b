SELECT FL_DATE, AIRLINE_ID, FL_NUM, ORIGIN_AIRPORT_ID, DEST_AIRPORT_ID, CRS_Dep_Time_f, CRS_Arr_Time_f
FROM (SELECT *, CASE WHEN CRS_DEP_TIME > 100 THEN CAST(floor(CRS_DEP_TIME / 100) AS FLOAT) + CAST(CAST(CRS_DEP_TIME % 100 AS DOUBLE) / 60 AS FLOAT) ELSE CAST(CAST(CRS_DEP_TIME AS DOUBLE) / 60 AS FLOAT) END AS CRS_Dep_Time_f, CASE WHEN CRS_ARR_TIME > 100 THEN CAST(floor(CRS_ARR_TIME / 100) AS FLOAT) + CAST(CAST(CRS_ARR_TIME % 100 AS DOUBLE) / 60 AS FLOAT) ELSE CAST(CAST(CRS_ARR_TIME AS DOUBLE) / 60 AS FLOAT) END AS CRS_Arr_Time_f FROM flights) h
WHERE CRS_Arr_Time_f < CRS_Dep_Time_f
