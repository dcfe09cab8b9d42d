-- Crew assignments: absent links are added once; linked pairs have no effect.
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
k AS (SELECT * FROM req WHERE method = 'POST' AND route = '/api/etapes/:id/intervenants/:id'),
d AS (SELECT k.*,
             EXISTS (SELECT 1 FROM etapes s WHERE s.id = k.cible) AND EXISTS (SELECT 1 FROM intervenants i WHERE i.id = k.cible2) AS refs,
             EXISTS (SELECT 1 FROM etape_intervenants l WHERE l.etape_id = k.cible AND l.intervenant_id = k.cible2) AS linked
      FROM k),
w AS (SELECT d.*, decision = 200 AND refs AND NOT linked AS ok FROM d),
x AS (SELECT w.*, COALESCE(ok AND seq = MIN(CASE WHEN ok THEN seq END) OVER (PARTITION BY cible, cible2), false) AS wins FROM w)
SELECT seq, cible AS etape_id, cible2 AS intervenant_id,
       CASE WHEN decision <> 200 OR NOT refs THEN 'refuse' WHEN wins THEN 'applique' ELSE 'sans_effet' END AS resultat,
       CASE WHEN decision <> 200 THEN 'acces' WHEN NOT refs THEN 'reference' END AS motif
FROM x
