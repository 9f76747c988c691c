-- State code list.
SELECT code AS state_code, label AS state_name FROM arrival_codes WHERE list_name = 'state'
