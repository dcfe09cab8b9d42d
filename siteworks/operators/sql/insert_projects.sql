-- Project creations: status default, creator from the actor.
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
k AS (SELECT * FROM req WHERE method = 'POST' AND route = '/api/chantiers'),
d AS (SELECT k.*, (CASE WHEN valide AND body IS NOT NULL THEN body->>'$.nom' END) AS nom, (CASE WHEN valide AND body IS NOT NULL THEN body->>'$.adresse' END) AS adresse, (CASE WHEN valide AND body IS NOT NULL THEN body->>'$.description' END) AS description, (CASE WHEN valide AND body IS NOT NULL THEN body->>'$.statut' END) AS statut_txt,
             (CASE WHEN valide AND body IS NOT NULL THEN body->>'$.date_debut' END) AS d1, (CASE WHEN valide AND body IS NOT NULL THEN body->>'$.date_fin_prevue' END) AS d2, (CASE WHEN valide AND body IS NOT NULL THEN body->>'$.budget' END) AS b FROM k),
m AS (SELECT d.*, CASE WHEN decision <> 200 THEN 'acces' WHEN NOT valide THEN 'format'
                       WHEN nom IS NULL OR adresse IS NULL THEN 'requis'
                       WHEN length(nom) > 150 OR (statut_txt IS NOT NULL AND statut_txt <> ''
                            AND statut_txt NOT IN ('non_commence', 'en_cours', 'termine', 'suspendu')) THEN 'valeur'
                       WHEN (d1 IS NOT NULL AND (CASE WHEN regexp_matches(d1, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(d1 AS DATE) END) IS NULL) OR (d2 IS NOT NULL AND (CASE WHEN regexp_matches(d2, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(d2 AS DATE) END) IS NULL)
                            OR (b IS NOT NULL AND (CASE WHEN regexp_matches(b, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(b AS DECIMAL(15,2)) END) IS NULL) THEN 'type' END AS motif
      FROM d),
hw AS (SELECT COALESCE(MAX(id), 0) AS hw FROM chantiers)
SELECT seq, CASE WHEN motif IS NULL THEN 'applique' ELSE 'refuse' END AS resultat, motif,
       CASE WHEN motif IS NULL THEN hw + seq END AS id, CASE WHEN motif IS NULL THEN nom END AS nom,
       CASE WHEN motif IS NULL THEN adresse END AS adresse, CASE WHEN motif IS NULL THEN description END AS description,
       CASE WHEN motif IS NULL THEN COALESCE(NULLIF(statut_txt, ''), 'non_commence') END AS statut,
       CASE WHEN motif IS NULL THEN CASE WHEN regexp_matches(d1, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(d1 AS DATE) END END AS date_debut, CASE WHEN motif IS NULL THEN CASE WHEN regexp_matches(d2, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(d2 AS DATE) END END AS date_fin_prevue,
       CASE WHEN motif IS NULL THEN TRY_CAST(b AS DECIMAL(15,2)) END AS budget,
       CASE WHEN motif IS NULL THEN actor_id END AS createur_id, CASE WHEN motif IS NULL THEN received_at END AS created_at
FROM m, hw
