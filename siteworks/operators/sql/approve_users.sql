-- Approve users applied from the request log.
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
k AS (SELECT * FROM req WHERE method = 'POST' AND route = '/api/admin/approuver/:id'),
d AS (SELECT k.*, u.statut AS old_statut, u.role AS old_role, u.id IS NOT NULL AS found,
             CASE WHEN decision <> 200 THEN 'acces' WHEN NOT valide THEN 'format' WHEN NOT found THEN 'introuvable' END AS pre
      FROM k LEFT JOIN utilisateurs u ON u.id = k.cible),
w AS (SELECT d.*, CASE WHEN pre IS NULL AND seq IS DISTINCT FROM MIN(CASE WHEN pre IS NULL AND old_statut = 'en_attente' THEN seq END) OVER (PARTITION BY cible) THEN 'deja_traite' ELSE pre END AS motif FROM d)
SELECT seq, cible, CASE WHEN motif IS NULL THEN 'applique' ELSE 'refuse' END AS resultat, motif,
       CASE WHEN motif IS NULL THEN 'actif' END AS statut,
       CASE WHEN motif IS NULL THEN old_role END AS role
FROM w
