-- The stored copy of the bronze distribution channels.
SELECT * FROM z_distch
