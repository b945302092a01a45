-- Trips without fully repeated rows.
SELECT DISTINCT * FROM trips
