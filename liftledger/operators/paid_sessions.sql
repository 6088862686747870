-- Stored sessions of paid channels, as stored.
SELECT s.* FROM sessions s WHERE s.channel IN (SELECT channel FROM channels WHERE is_paid)
