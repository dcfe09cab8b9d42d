-- Full project updates: omitted fields become NULL; the state after each request.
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
k AS (SELECT * FROM req WHERE method = 'PUT' AND route = '/api/chantiers/:id'),
d AS (SELECT k.*, (CASE WHEN valide AND body IS NOT NULL THEN body->>'$.nom' END) AS nom_txt, (CASE WHEN valide AND body IS NOT NULL THEN body->>'$.adresse' END) AS adresse_txt, (CASE WHEN valide AND body IS NOT NULL THEN body->>'$.description' END) AS description_txt, (CASE WHEN valide AND body IS NOT NULL THEN body->>'$.statut' END) AS statut_txt, (CASE WHEN valide AND body IS NOT NULL THEN body->>'$.date_debut' END) AS date_debut_txt, (CASE WHEN valide AND body IS NOT NULL THEN body->>'$.date_fin_prevue' END) AS date_fin_prevue_txt, (CASE WHEN valide AND body IS NOT NULL THEN body->>'$.date_fin_reelle' END) AS date_fin_reelle_txt, (CASE WHEN valide AND body IS NOT NULL THEN body->>'$.budget' END) AS budget_txt, EXISTS (SELECT 1 FROM chantiers t WHERE t.id = k.cible) AS found FROM k),
m AS (SELECT d.*, nom_txt AS nom, adresse_txt AS adresse, description_txt AS description, statut_txt AS statut, CASE WHEN regexp_matches(date_debut_txt, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(date_debut_txt AS DATE) END AS date_debut, CASE WHEN regexp_matches(date_fin_prevue_txt, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(date_fin_prevue_txt AS DATE) END AS date_fin_prevue, CASE WHEN regexp_matches(date_fin_reelle_txt, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(date_fin_reelle_txt AS DATE) END AS date_fin_reelle, CASE WHEN regexp_matches(budget_txt, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(budget_txt AS DECIMAL(15,2)) END AS budget, received_at AS updated_at,
             CASE WHEN decision <> 200 THEN 'acces' WHEN NOT valide THEN 'format' WHEN NOT found THEN 'introuvable'
                  WHEN nom_txt IS NULL OR adresse_txt IS NULL THEN 'requis' WHEN (statut_txt IS NOT NULL AND statut_txt NOT IN ('non_commence', 'en_cours', 'termine', 'suspendu')) OR length(nom_txt) > 150 THEN 'valeur' WHEN (budget_txt IS NOT NULL AND budget_txt <> '' AND (CASE WHEN regexp_matches(budget_txt, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(budget_txt AS DECIMAL(15,2)) END) IS NULL) OR (date_debut_txt IS NOT NULL AND date_debut_txt <> '' AND (CASE WHEN regexp_matches(date_debut_txt, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(date_debut_txt AS DATE) END) IS NULL) OR (date_fin_prevue_txt IS NOT NULL AND date_fin_prevue_txt <> '' AND (CASE WHEN regexp_matches(date_fin_prevue_txt, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(date_fin_prevue_txt AS DATE) END) IS NULL) OR (date_fin_reelle_txt IS NOT NULL AND date_fin_reelle_txt <> '' AND (CASE WHEN regexp_matches(date_fin_reelle_txt, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(date_fin_reelle_txt AS DATE) END) IS NULL) THEN 'type' END AS motif FROM d),
w AS (SELECT m.*, last_value(CASE WHEN motif IS NULL THEN seq END IGNORE NULLS)
                  OVER (PARTITION BY cible ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS last_ok FROM m)
SELECT w.seq, w.cible, CASE WHEN w.motif IS NULL THEN 'applique' ELSE 'refuse' END AS resultat, w.motif, CASE WHEN w.last_ok IS NOT NULL THEN a.nom ELSE o.nom END AS nom, CASE WHEN w.last_ok IS NOT NULL THEN a.adresse ELSE o.adresse END AS adresse, CASE WHEN w.last_ok IS NOT NULL THEN a.description ELSE o.description END AS description, CASE WHEN w.last_ok IS NOT NULL THEN a.statut ELSE o.statut END AS statut, CASE WHEN w.last_ok IS NOT NULL THEN a.date_debut ELSE o.date_debut END AS date_debut, CASE WHEN w.last_ok IS NOT NULL THEN a.date_fin_prevue ELSE o.date_fin_prevue END AS date_fin_prevue, CASE WHEN w.last_ok IS NOT NULL THEN a.date_fin_reelle ELSE o.date_fin_reelle END AS date_fin_reelle, CASE WHEN w.last_ok IS NOT NULL THEN a.budget ELSE o.budget END AS budget, o.budget_total AS budget_total, CASE WHEN w.last_ok IS NOT NULL THEN a.updated_at ELSE o.updated_at END AS updated_at
FROM w LEFT JOIN m a ON a.seq = w.last_ok LEFT JOIN chantiers o ON o.id = w.cible
