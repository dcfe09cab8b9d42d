-- All projects, newest first.
SELECT * FROM chantiers ORDER BY created_at DESC NULLS FIRST, id
