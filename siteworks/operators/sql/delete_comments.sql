-- Comment deletions, allowed only to the author; the first such request applies.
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
k AS (SELECT * FROM req WHERE method = 'DELETE' AND route = '/api/commentaires/:id'),
c AS (SELECT DISTINCT id, utilisateur_id FROM commentaires),
d AS (SELECT k.*, decision = 200 AND c.id IS NOT NULL AND c.utilisateur_id = k.actor_id AS ok
      FROM k LEFT JOIN c ON c.id = k.cible),
w AS (SELECT d.*, COALESCE(ok AND seq = MIN(CASE WHEN ok THEN seq END) OVER (PARTITION BY cible), false) AS wins FROM d)
SELECT seq, cible, CASE WHEN wins THEN 'applique' ELSE 'refuse' END AS resultat,
       CASE WHEN decision <> 200 THEN 'acces' WHEN NOT wins THEN 'interdit' END AS motif
FROM w
