SELECT f.QUARTER, q.Description AS QUARTER_LABEL FROM flights f LEFT JOIN quarter_codes q ON f.QUARTER = q.Code
