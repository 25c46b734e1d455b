SELECT CRS_DEP_TIME, DEP_TIME, TAXI_OUT, WHEELS_OFF, WHEELS_ON, TAXI_IN, CRS_ARR_TIME, ARR_TIME FROM flights
