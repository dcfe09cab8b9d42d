-- Partial expense corrections: each field keeps its value unless a request sends one.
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
k AS (SELECT * FROM req WHERE method = 'PUT' AND route = '/api/budget/depenses/:id'),
e AS (SELECT DISTINCT id, chantier_id, etape_id, description, montant, categorie, date FROM depenses),
d AS (SELECT k.*, (CASE WHEN valide AND body IS NOT NULL THEN body->>'$.description' END) AS description_txt, (CASE WHEN valide AND body IS NOT NULL THEN body->>'$.montant' END) AS montant_txt, (CASE WHEN valide AND body IS NOT NULL THEN body->>'$.categorie' END) AS categorie_txt,
             (CASE WHEN valide AND body IS NOT NULL THEN body->>'$.date' END) AS date_txt, EXISTS (SELECT 1 FROM e WHERE e.id = k.cible) AS found FROM k),
m AS (SELECT d.*, CASE WHEN decision <> 200 THEN 'acces' WHEN NOT valide THEN 'format' WHEN NOT found THEN 'introuvable'
                       WHEN (montant_txt IS NOT NULL AND (CASE WHEN regexp_matches(montant_txt, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(montant_txt AS DECIMAL(15,2)) END) IS NULL) OR (date_txt IS NOT NULL AND date_txt <> '' AND (CASE WHEN regexp_matches(date_txt, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(date_txt AS DATE) END) IS NULL) THEN 'type' END AS motif
      FROM d),
v AS (SELECT m.*, CASE WHEN motif IS NULL THEN description_txt END AS p_description,
             CASE WHEN motif IS NULL THEN CASE WHEN regexp_matches(montant_txt, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(montant_txt AS DECIMAL(15,2)) END END AS p_montant,
             CASE WHEN motif IS NULL THEN categorie_txt END AS p_categorie,
             CASE WHEN motif IS NULL THEN CASE WHEN regexp_matches(date_txt, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(date_txt AS DATE) END END AS p_date FROM m),
w AS (SELECT v.*, last_value(p_description IGNORE NULLS) OVER (PARTITION BY cible ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS s_description, last_value(p_montant IGNORE NULLS) OVER (PARTITION BY cible ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS s_montant, last_value(p_categorie IGNORE NULLS) OVER (PARTITION BY cible ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS s_categorie, last_value(p_date IGNORE NULLS) OVER (PARTITION BY cible ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS s_date
      FROM v)
SELECT w.seq, w.cible, CASE WHEN w.motif IS NULL THEN 'applique' ELSE 'refuse' END AS resultat, w.motif,
       e.chantier_id, e.etape_id, COALESCE(w.s_description, e.description) AS description, COALESCE(w.s_montant, e.montant) AS montant, COALESCE(w.s_categorie, e.categorie) AS categorie, COALESCE(w.s_date, e.date) AS date
FROM w LEFT JOIN e ON e.id = w.cible
