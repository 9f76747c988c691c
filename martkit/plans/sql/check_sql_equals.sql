-- Catalog rows with a zero duration compared with the required 0.
SELECT CAST(count(*) AS VARCHAR) AS observed, '0' AS expected, CAST(count(*) AS VARCHAR) = '0' AS passed
FROM song_catalog WHERE duration = 0
