-- Contractor creations stored as sent.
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
k AS (SELECT * FROM req WHERE method = 'POST' AND route = '/api/intervenants'),
d AS (SELECT k.*, (CASE WHEN valide AND body IS NOT NULL THEN body->>'$.nom' END) AS nom, (CASE WHEN valide AND body IS NOT NULL THEN body->>'$.prenom' END) AS prenom, (CASE WHEN valide AND body IS NOT NULL THEN body->>'$.role' END) AS role, (CASE WHEN valide AND body IS NOT NULL THEN body->>'$.telephone' END) AS telephone, (CASE WHEN valide AND body IS NOT NULL THEN body->>'$.email' END) AS email, (CASE WHEN valide AND body IS NOT NULL THEN body->>'$.entreprise' END) AS entreprise, (CASE WHEN valide AND body IS NOT NULL THEN body->>'$.specialite' END) AS specialite FROM k),
m AS (SELECT d.*, CASE WHEN decision <> 200 THEN 'acces' WHEN NOT valide THEN 'format'
                       WHEN nom IS NULL OR prenom IS NULL THEN 'requis' WHEN COALESCE(length(nom) > 100, false) OR COALESCE(length(prenom) > 100, false) OR COALESCE(length(role) > 100, false) OR COALESCE(length(telephone) > 20, false) OR COALESCE(length(email) > 150, false) OR COALESCE(length(entreprise) > 150, false) OR COALESCE(length(specialite) > 100, false) THEN 'valeur' END AS motif FROM d),
hw AS (SELECT COALESCE(MAX(id), 0) AS hw FROM intervenants)
SELECT seq, CASE WHEN motif IS NULL THEN 'applique' ELSE 'refuse' END AS resultat, motif,
       CASE WHEN motif IS NULL THEN hw + seq END AS id,
       CASE WHEN motif IS NULL THEN nom END AS nom, CASE WHEN motif IS NULL THEN prenom END AS prenom, CASE WHEN motif IS NULL THEN role END AS role, CASE WHEN motif IS NULL THEN telephone END AS telephone, CASE WHEN motif IS NULL THEN email END AS email, CASE WHEN motif IS NULL THEN entreprise END AS entreprise, CASE WHEN motif IS NULL THEN specialite END AS specialite,
       CASE WHEN motif IS NULL THEN received_at END AS created_at
FROM m, hw
