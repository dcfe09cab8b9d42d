-- Photo uploads: images up to 5 MiB by extension or MIME type, for existing stages, recorded in the manifest.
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
k AS (SELECT * FROM req WHERE method = 'POST' AND route = '/api/photos'),
d AS (SELECT k.*, (CASE WHEN valide AND body IS NOT NULL THEN body->>'$.file.originalname' END) AS fname, (CASE WHEN valide AND body IS NOT NULL THEN body->>'$.file.mimetype' END) AS mime, (CASE WHEN valide AND body IS NOT NULL THEN body->>'$.file.size' END) AS size_txt,
             (CASE WHEN valide AND body IS NOT NULL THEN body->>'$.etape_id' END) AS e_txt, (CASE WHEN valide AND body IS NOT NULL THEN body->>'$.description' END) AS descr FROM k),
x AS (SELECT d.*, lower(regexp_extract(regexp_extract(fname, '([^/]*)$', 1), '[^.](\.[^.]*)$', 1)) AS ext FROM d),
m AS (SELECT x.*, CASE WHEN decision <> 200 THEN 'acces' WHEN NOT valide THEN 'format'
                       WHEN fname IS NULL
                            OR NOT (COALESCE(regexp_matches(ext, 'jpeg|jpg|png|gif|webp'), false)
                                    OR COALESCE(regexp_matches(regexp_replace(mime, 'image/', ''), 'jpeg|jpg|png|gif|webp'), false))
                            OR COALESCE(TRY_CAST(size_txt AS BIGINT) > 5242880, false) THEN 'fichier'
                       WHEN (e_txt IS NULL OR e_txt = '' OR (regexp_matches(e_txt, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND TRY_CAST(e_txt AS DOUBLE) = 0)) THEN 'requis'
                       WHEN NOT COALESCE(regexp_matches(e_txt, '^[+-]?[0-9]+$') AND TRY_CAST(e_txt AS BIGINT) IN (SELECT id FROM etapes), false) THEN 'reference' END AS motif
      FROM x),
hw AS (SELECT COALESCE(MAX(id), 0) AS hw FROM photos)
SELECT seq, CASE WHEN motif IS NULL THEN 'applique' ELSE 'refuse' END AS resultat, motif,
       CASE WHEN motif IS NULL THEN hw + seq END AS id, CASE WHEN motif IS NULL THEN TRY_CAST(e_txt AS BIGINT) END AS etape_id,
       CASE WHEN motif IS NULL THEN '/uploads/' || seq || '-' || left(sha256(seq || '/' || fname), 12)
                                    || CASE WHEN ext = '' THEN '.jpg' ELSE ext END END AS url,
       CASE WHEN motif IS NULL THEN COALESCE(NULLIF(descr, ''), '') END AS description,
       CASE WHEN motif IS NULL THEN received_at END AS created_at
FROM m, hw
