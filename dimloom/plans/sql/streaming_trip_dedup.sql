-- Each distinct trip of the trip stream once.
SELECT DISTINCT * FROM trips
