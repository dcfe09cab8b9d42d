-- Stage deletions with the numbers of links, photos, comments removed and ledger entries detached.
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
k AS (SELECT * FROM req WHERE method = 'DELETE' AND route = '/api/etapes/:id'),
d AS (SELECT k.*, decision = 200 AND EXISTS (SELECT 1 FROM etapes s WHERE s.id = k.cible) AS ok FROM k),
w AS (SELECT d.*, COALESCE(ok AND seq = MIN(CASE WHEN ok THEN seq END) OVER (PARTITION BY cible), false) AS wins FROM d),
l AS (SELECT etape_id, COUNT(*) AS n FROM (SELECT DISTINCT etape_id, intervenant_id FROM etape_intervenants) GROUP BY 1),
ph AS (SELECT etape_id, COUNT(*) AS n FROM photos GROUP BY 1),
c AS (SELECT etape_id, COUNT(*) AS n FROM (SELECT DISTINCT id, etape_id FROM commentaires) GROUP BY 1),
e AS (SELECT etape_id, COUNT(*) AS n FROM (SELECT DISTINCT id, etape_id FROM depenses UNION ALL SELECT DISTINCT id, etape_id FROM revenus) GROUP BY 1)
SELECT seq, cible, CASE WHEN wins THEN 'applique' ELSE 'refuse' END AS resultat,
       CASE WHEN decision <> 200 THEN 'acces' WHEN NOT wins THEN 'introuvable' END AS motif,
       (CASE WHEN wins THEN COALESCE(l.n, 0) ELSE 0 END)::BIGINT AS nb_liens,
       (CASE WHEN wins THEN COALESCE(ph.n, 0) ELSE 0 END)::BIGINT AS nb_photos,
       (CASE WHEN wins THEN COALESCE(c.n, 0) ELSE 0 END)::BIGINT AS nb_commentaires,
       (CASE WHEN wins THEN COALESCE(e.n, 0) ELSE 0 END)::BIGINT AS nb_ecritures
FROM w LEFT JOIN l ON l.etape_id = w.cible LEFT JOIN ph ON ph.etape_id = w.cible
LEFT JOIN c ON c.etape_id = w.cible LEFT JOIN e ON e.etape_id = w.cible
