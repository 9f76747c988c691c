-- Port code list.
SELECT code AS airport_code, label AS airport_name FROM arrival_codes WHERE list_name = 'port'
