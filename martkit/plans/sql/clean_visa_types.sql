-- Visa category list with integer codes.
SELECT TRY_CAST(code AS INTEGER) AS visa_code, label AS visa_type FROM arrival_codes WHERE list_name = 'visa'
