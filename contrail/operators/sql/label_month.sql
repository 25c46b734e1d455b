SELECT f.MONTH, m.Description AS MONTH_LABEL FROM flights f LEFT JOIN month_codes m ON f.MONTH = m.Code
