-- The 'city' list (state codes and names).
SELECT code AS city_code, label AS city_name FROM arrival_codes WHERE list_name = 'city'
