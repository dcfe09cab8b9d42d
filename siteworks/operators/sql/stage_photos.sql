-- Every photo by stage, newest first.
SELECT * FROM photos ORDER BY etape_id, created_at DESC NULLS FIRST, id
