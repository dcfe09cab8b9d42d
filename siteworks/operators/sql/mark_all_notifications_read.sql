-- 'Mark all as read' requests with the number of notifications unread just before.
WITH req AS (
  SELECT r.*, regexp_replace(r.path, '[0-9]+', ':id', 'g') AS route,
         TRY_CAST(regexp_extract_all(r.path, '[0-9]+')[1] AS BIGINT) AS cible,
         TRY_CAST(regexp_extract_all(r.path, '[0-9]+')[2] AS BIGINT) AS cible2,
         CASE WHEN r.body IS NULL OR starts_with(lower(trim(r.content_type)), 'application/x-www-form-urlencoded') THEN true
              ELSE json_valid(r.body) END AS valide,
         (CASE WHEN r.path = '/api/auth/register' THEN 200
               WHEN u.id IS NULL THEN 401
               WHEN u.statut IS DISTINCT FROM 'actif' THEN 403
               WHEN starts_with(r.path, '/api/admin/') AND u.role IS DISTINCT FROM 'admin' THEN 403
               WHEN (starts_with(r.path, '/api/budget/depenses') OR starts_with(r.path, '/api/budget/revenus')
                     OR starts_with(r.path, '/api/depenses'))
                    AND COALESCE(u.role IN ('admin', 'chef_chantier'), false) = false THEN 403
               ELSE 200 END) AS decision
  FROM (SELECT DISTINCT * FROM api_requests) r LEFT JOIN utilisateurs u ON u.id = r.actor_id
),
k AS (SELECT * FROM req WHERE method = 'PUT' AND route = '/api/notifications/tous/lus'),
u AS (SELECT utilisateur_id, COUNT(*) FILTER (WHERE lu IS NOT TRUE) AS unread
      FROM (SELECT DISTINCT * FROM notifications) GROUP BY utilisateur_id),
w AS (SELECT k.*, MIN(CASE WHEN decision = 200 THEN seq END) OVER (PARTITION BY actor_id) AS first_ok FROM k)
SELECT seq, actor_id AS utilisateur_id, CASE WHEN decision = 200 THEN 'applique' ELSE 'refuse' END AS resultat,
       CASE WHEN decision <> 200 THEN 'acces' END AS motif,
       (CASE WHEN first_ok IS NOT NULL AND seq > first_ok THEN 0 ELSE COALESCE(u.unread, 0) END)::BIGINT AS nb
FROM w LEFT JOIN u ON u.utilisateur_id = w.actor_id
