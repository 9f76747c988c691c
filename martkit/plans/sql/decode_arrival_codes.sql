-- Arrival codes replaced by their (trimmed, smallest) labels; unknown states fall back to '99'.
WITH labels AS (
  SELECT list_name, code, min(trim(label)) AS label FROM arrival_codes GROUP BY list_name, code
)
SELECT CAST(trunc(a.cicid) AS INTEGER) AS cic_id,
       (SELECT label FROM labels WHERE list_name = 'port' AND code = a.i94port) AS port_name,
       (SELECT label FROM labels WHERE list_name = 'country' AND code = CAST(CAST(trunc(a.i94res) AS INTEGER) AS VARCHAR)) AS country_name,
       (SELECT label FROM labels WHERE list_name = 'mode' AND code = CAST(CAST(trunc(a.i94mode) AS INTEGER) AS VARCHAR)) AS mode_name,
       (SELECT label FROM labels WHERE list_name = 'visa' AND code = CAST(CAST(trunc(a.i94visa) AS INTEGER) AS VARCHAR)) AS visa_name,
       coalesce((SELECT label FROM labels WHERE list_name = 'state' AND code = a.i94addr),
                (SELECT label FROM labels WHERE list_name = 'state' AND code = '99')) AS state_name
FROM border_arrivals a
