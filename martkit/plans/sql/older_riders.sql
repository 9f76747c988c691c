-- Trips of riders born in 1945 or earlier (unknown years excluded).
SELECT * FROM bike_trips WHERE birthyear > 0 AND birthyear <= 1945
