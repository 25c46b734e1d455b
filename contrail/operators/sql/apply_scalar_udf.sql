SELECT CRS_DEP_TIME, CAST(floor(CRS_DEP_TIME / 100) * 60 + CRS_DEP_TIME % 100 AS BIGINT) AS CRS_Dep_Minutes FROM flights
