-- Distinct foreign-key values of cleaned arrivals without a dimension row.
WITH clean AS (
  SELECT CAST(trunc(cicid) AS INTEGER) AS cic_id, CAST(trunc(i94yr) AS INTEGER) AS year,
         CAST(trunc(i94mon) AS INTEGER) AS month, CAST(trunc(i94cit) AS INTEGER) AS cit_country_code,
         CAST(trunc(i94res) AS INTEGER) AS orig_country_code, i94port AS port_code,
         DATE '1960-01-01' + CAST(trunc(arrdate) AS INTEGER) AS arrival_date,
         CAST(trunc(i94mode) AS INTEGER) AS mode_code, i94addr AS state_code,
         DATE '1960-01-01' + CAST(trunc(depdate) AS INTEGER) AS departure_date,
         CAST(trunc(i94bir) AS INTEGER) AS age, CAST(trunc(i94visa) AS INTEGER) AS visa_code,
         CAST(trunc("count") AS INTEGER) AS counter, visapost AS visa_post, matflag,
         CAST(trunc(biryear) AS INTEGER) AS birth_year, dtaddto, gender, airline, admnum, fltno,
         visatype AS visa_type
  FROM border_arrivals
),
ports AS (
  SELECT local_code AS port_code FROM airports
  WHERE iso_country = 'US' AND type IN ('large_airport', 'medium_airport', 'small_airport')
), carriers AS (
  SELECT iata AS airline FROM airlines WHERE iata IS NOT NULL AND airline_id > 1
), countries AS (
  SELECT TRY_CAST(code AS INTEGER) AS country_code, label AS country_name FROM arrival_codes WHERE list_name = 'country'
), visas AS (
  SELECT TRY_CAST(code AS INTEGER) AS visa_code, label AS visa_type FROM arrival_codes WHERE list_name = 'visa'
), modes AS (
  SELECT TRY_CAST(code AS INTEGER) AS mode_code, label AS mode_name FROM arrival_codes WHERE list_name = 'mode'
), states AS (
  SELECT code AS state_code FROM arrival_codes WHERE list_name = 'state'
), demo AS (
  SELECT DISTINCT state_code FROM city_demographics
)
SELECT 'port' AS relationship, CAST(c.port_code AS VARCHAR) AS key_value FROM (SELECT DISTINCT port_code FROM clean) c
  WHERE NOT EXISTS (SELECT 1 FROM ports d WHERE d.port_code = c.port_code)
UNION ALL
SELECT 'airline' AS relationship, CAST(c.airline AS VARCHAR) AS key_value FROM (SELECT DISTINCT airline FROM clean) c
  WHERE NOT EXISTS (SELECT 1 FROM carriers d WHERE d.airline = c.airline)
UNION ALL
SELECT 'country' AS relationship, CAST(c.orig_country_code AS VARCHAR) AS key_value FROM (SELECT DISTINCT orig_country_code FROM clean) c
  WHERE NOT EXISTS (SELECT 1 FROM countries d WHERE d.country_code = c.orig_country_code)
UNION ALL
SELECT 'demographics' AS relationship, CAST(c.state_code AS VARCHAR) AS key_value FROM (SELECT DISTINCT state_code FROM clean) c
  WHERE NOT EXISTS (SELECT 1 FROM demo d WHERE d.state_code = c.state_code)
UNION ALL
SELECT 'mode' AS relationship, CAST(c.mode_code AS VARCHAR) AS key_value FROM (SELECT DISTINCT mode_code FROM clean) c
  WHERE NOT EXISTS (SELECT 1 FROM modes d WHERE d.mode_code = c.mode_code)
UNION ALL
SELECT 'state' AS relationship, CAST(c.state_code AS VARCHAR) AS key_value FROM (SELECT DISTINCT state_code FROM clean) c
  WHERE NOT EXISTS (SELECT 1 FROM states d WHERE d.state_code = c.state_code)
UNION ALL
SELECT 'visa' AS relationship, CAST(c.visa_code AS VARCHAR) AS key_value FROM (SELECT DISTINCT visa_code FROM clean) c
  WHERE NOT EXISTS (SELECT 1 FROM visas d WHERE d.visa_code = c.visa_code)
