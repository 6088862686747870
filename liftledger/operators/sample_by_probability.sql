-- Distinct sessions with h('sample', session_id) / 2^32 < 0.01.
SELECT DISTINCT ON (session_id) * FROM sessions
WHERE ('0x' || substr(md5('sample:' || session_id), 1, 8))::BIGINT / 4294967296.0 < 0.01
