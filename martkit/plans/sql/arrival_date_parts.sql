-- Text year, month and day of each cleaned arrival date.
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
)
SELECT cic_id, arrival_date, strftime(arrival_date, '%Y') AS arrival_year,
       strftime(arrival_date, '%m') AS arrival_month, strftime(arrival_date, '%d') AS arrival_day
FROM clean
