-- Unread notifications among each user's fifty newest.
WITH l AS (
  SELECT utilisateur_id, lu FROM (
    SELECT n.*, row_number() OVER (PARTITION BY utilisateur_id ORDER BY created_at DESC NULLS FIRST, id) AS rang
    FROM (SELECT DISTINCT * FROM notifications) n
  ) WHERE rang <= 50
)
SELECT u.id AS utilisateur_id, COUNT(l.utilisateur_id) FILTER (WHERE l.lu IS NOT TRUE)::BIGINT AS non_lues
FROM utilisateurs u LEFT JOIN l ON l.utilisateur_id = u.id GROUP BY u.id
