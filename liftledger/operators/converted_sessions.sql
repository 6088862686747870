-- Stored sessions that converted, as stored.
SELECT * FROM sessions WHERE converted
