-- Each user's fifty newest notifications with their rank.
SELECT * FROM (
  SELECT n.*, (row_number() OVER (PARTITION BY utilisateur_id ORDER BY created_at DESC NULLS FIRST, id))::INTEGER AS rang
  FROM (SELECT DISTINCT * FROM notifications) n
) WHERE rang <= 50
