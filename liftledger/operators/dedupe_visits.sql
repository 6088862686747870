-- One row per delivered visit.
SELECT DISTINCT ON (visit_key) * FROM visits
