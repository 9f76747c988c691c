-- US large, medium and small airports with state region and float elevation.
SELECT ident, type, name, TRY_CAST(elevation_ft AS FLOAT) AS elevation_ft, continent, iso_country,
       substring(iso_region, 4, 2) AS iso_region, municipality, gps_code, iata_code, local_code AS port_code, coordinates
FROM airports
WHERE iso_country = 'US' AND type IN ('large_airport', 'medium_airport', 'small_airport')
