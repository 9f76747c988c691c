-- Country code list with integer codes.
SELECT TRY_CAST(code AS INTEGER) AS country_code, label AS country_name FROM arrival_codes WHERE list_name = 'country'
