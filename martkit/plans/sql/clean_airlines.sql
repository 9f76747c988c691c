-- Airlines with an IATA code and an id above 1.
SELECT airline_id, name, alias, iata AS airline, icao, call_sign, country, active
FROM airlines WHERE iata IS NOT NULL AND airline_id > 1
