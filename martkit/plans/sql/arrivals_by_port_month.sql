-- Arrivals per port and month of arrival with rounded visa-category shares.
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
),
fact AS (
  SELECT clean.*, strftime(arrival_date, '%Y') AS arrival_year, strftime(arrival_date, '%m') AS arrival_month,
         strftime(arrival_date, '%d') AS arrival_day
  FROM clean
  WHERE state_code IN (SELECT state_code FROM demo)
    AND state_code IN (SELECT state_code FROM states)
    AND port_code IN (SELECT port_code FROM ports)
    AND airline IN (SELECT airline FROM carriers)
    AND orig_country_code IN (SELECT country_code FROM countries)
    AND visa_code IN (SELECT visa_code FROM visas)
    AND mode_code IN (SELECT mode_code FROM modes)
)
, counts AS (
  SELECT port_code, make_date(year(arrival_date), month(arrival_date), 1) AS month_start, count(*) AS arrivals,
         count(*) FILTER (WHERE visa_code = 1) AS business, count(*) FILTER (WHERE visa_code = 2) AS pleasure,
         count(*) FILTER (WHERE visa_code = 3) AS student
  FROM fact GROUP BY 1, 2
)
SELECT port_code, month_start, CAST(arrivals AS BIGINT) AS arrivals,
       CAST(((200 * business + arrivals) // (2 * arrivals)) / 100.0 AS DOUBLE) AS business_share,
       CAST(((200 * pleasure + arrivals) // (2 * arrivals)) / 100.0 AS DOUBLE) AS pleasure_share,
       CAST(((200 * student + arrivals) // (2 * arrivals)) / 100.0 AS DOUBLE) AS student_share
FROM counts
