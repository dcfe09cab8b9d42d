-- Account rejections and deletions: not oneself, not referenced, once.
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
k AS (SELECT * FROM req WHERE (method = 'POST' AND route = '/api/admin/rejeter/:id')
                           OR (method = 'DELETE' AND route = '/api/admin/utilisateurs/:id')),
refs AS (SELECT createur_id AS id FROM chantiers WHERE createur_id IS NOT NULL
         UNION SELECT uploader_id FROM chantier_documents WHERE uploader_id IS NOT NULL),
d AS (SELECT k.*, EXISTS (SELECT 1 FROM utilisateurs u WHERE u.id = k.cible) AS found,
             EXISTS (SELECT 1 FROM refs WHERE refs.id = k.cible) AS referenced FROM k),
w AS (SELECT d.*, decision = 200 AND cible IS DISTINCT FROM actor_id AND found AND NOT referenced AS ok FROM d),
x AS (SELECT w.*, MIN(CASE WHEN ok THEN seq END) OVER (PARTITION BY cible) AS first_ok FROM w)
SELECT seq, cible,
       CASE WHEN ok AND seq = first_ok THEN 'applique' ELSE 'refuse' END AS resultat,
       CASE WHEN decision <> 200 THEN 'acces' WHEN cible = actor_id THEN 'soi_meme'
            WHEN NOT found OR (first_ok IS NOT NULL AND seq > first_ok) THEN 'introuvable'
            WHEN referenced THEN 'reference' END AS motif
FROM x
