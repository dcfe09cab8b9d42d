-- Comments: blank text refused, stored untrimmed, the actor is the author.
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
k AS (SELECT * FROM req WHERE method = 'POST' AND route = '/api/commentaires'),
d AS (SELECT k.*, (CASE WHEN valide AND body IS NOT NULL THEN body->>'$.contenu' END) AS contenu, TRY_CAST((CASE WHEN valide AND body IS NOT NULL THEN body->>'$.etape_id' END) AS BIGINT) AS etape
      FROM k),
m AS (SELECT d.*, CASE WHEN decision <> 200 THEN 'acces' WHEN NOT valide THEN 'format'
                       WHEN contenu IS NULL OR regexp_matches(contenu, '^[\s\p{Z}\x{FEFF}\x{0B}]*$') THEN 'requis'
                       WHEN NOT EXISTS (SELECT 1 FROM etapes s WHERE s.id = d.etape) THEN 'reference' END AS motif
      FROM d),
hw AS (SELECT COALESCE(MAX(id), 0) AS hw FROM commentaires)
SELECT seq, CASE WHEN motif IS NULL THEN 'applique' ELSE 'refuse' END AS resultat, motif,
       CASE WHEN motif IS NULL THEN hw + seq END AS id, CASE WHEN motif IS NULL THEN etape END AS etape_id,
       CASE WHEN motif IS NULL THEN actor_id END AS utilisateur_id, CASE WHEN motif IS NULL THEN contenu END AS contenu,
       CASE WHEN motif IS NULL THEN received_at END AS created_at
FROM m, hw
