-- Entry mode list with integer codes.
SELECT TRY_CAST(code AS INTEGER) AS mode_code, label AS mode_name FROM arrival_codes WHERE list_name = 'mode'
