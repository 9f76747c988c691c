-- Trips of riders born after 2000.
SELECT * FROM bike_trips WHERE birthyear > 2000
