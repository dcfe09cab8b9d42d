-- Stage creations: status and order defaults, the project must exist.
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
k AS (SELECT * FROM req WHERE method = 'POST' AND route = '/api/etapes'),
d AS (SELECT k.*, (CASE WHEN valide AND body IS NOT NULL THEN body->>'$.chantier_id' END) AS c_txt, (CASE WHEN valide AND body IS NOT NULL THEN body->>'$.titre' END) AS titre, (CASE WHEN valide AND body IS NOT NULL THEN body->>'$.description' END) AS description, (CASE WHEN valide AND body IS NOT NULL THEN body->>'$.statut' END) AS statut_txt,
             (CASE WHEN valide AND body IS NOT NULL THEN body->>'$.ordre' END) AS o_txt, (CASE WHEN valide AND body IS NOT NULL THEN body->>'$.date_debut' END) AS d1, (CASE WHEN valide AND body IS NOT NULL THEN body->>'$.date_fin' END) AS d2 FROM k),
t AS (SELECT d.*, CASE WHEN regexp_matches(c_txt, '^[+-]?[0-9]+$') THEN TRY_CAST(c_txt AS BIGINT) END AS chantier,
             CASE WHEN regexp_matches(o_txt, '^[+-]?[0-9]+$') THEN TRY_CAST(o_txt AS INTEGER) END AS ordre_val FROM d),
m AS (SELECT t.*, CASE WHEN decision <> 200 THEN 'acces' WHEN NOT valide THEN 'format'
                       WHEN (c_txt IS NULL OR c_txt = '' OR (regexp_matches(c_txt, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND TRY_CAST(c_txt AS DOUBLE) = 0)) OR titre IS NULL THEN 'requis'
                       WHEN length(titre) > 200 OR (statut_txt IS NOT NULL AND statut_txt <> ''
                            AND statut_txt NOT IN ('non_commence', 'en_cours', 'termine')) THEN 'valeur'
                       WHEN chantier IS NULL OR (NOT (o_txt IS NULL OR o_txt = '' OR (regexp_matches(o_txt, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND TRY_CAST(o_txt AS DOUBLE) = 0)) AND ordre_val IS NULL)
                            OR (d1 IS NOT NULL AND d1 <> '' AND (CASE WHEN regexp_matches(d1, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(d1 AS DATE) END) IS NULL) OR (d2 IS NOT NULL AND d2 <> '' AND (CASE WHEN regexp_matches(d2, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(d2 AS DATE) END) IS NULL) THEN 'type'
                       WHEN NOT EXISTS (SELECT 1 FROM chantiers c WHERE c.id = t.chantier) THEN 'reference' END AS motif
      FROM t),
hw AS (SELECT COALESCE(MAX(id), 0) AS hw FROM etapes)
SELECT seq, CASE WHEN motif IS NULL THEN 'applique' ELSE 'refuse' END AS resultat, motif,
       CASE WHEN motif IS NULL THEN hw + seq END AS id, CASE WHEN motif IS NULL THEN chantier END AS chantier_id,
       CASE WHEN motif IS NULL THEN titre END AS titre, CASE WHEN motif IS NULL THEN description END AS description,
       CASE WHEN motif IS NULL THEN COALESCE(NULLIF(statut_txt, ''), 'non_commence') END AS statut,
       CASE WHEN motif IS NULL THEN CASE WHEN (o_txt IS NULL OR o_txt = '' OR (regexp_matches(o_txt, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND TRY_CAST(o_txt AS DOUBLE) = 0)) THEN 1 ELSE ordre_val END END AS ordre,
       CASE WHEN motif IS NULL THEN CASE WHEN regexp_matches(d1, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(d1 AS DATE) END END AS date_debut, CASE WHEN motif IS NULL THEN CASE WHEN regexp_matches(d2, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(d2 AS DATE) END END AS date_fin,
       CASE WHEN motif IS NULL THEN received_at END AS created_at
FROM m, hw
