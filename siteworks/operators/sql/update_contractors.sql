-- Full contractor updates: omitted fields become NULL.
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
k AS (SELECT * FROM req WHERE method = 'PUT' AND route = '/api/intervenants/:id'),
d AS (SELECT k.*, (CASE WHEN valide AND body IS NOT NULL THEN body->>'$.nom' END) AS nom_txt, (CASE WHEN valide AND body IS NOT NULL THEN body->>'$.prenom' END) AS prenom_txt, (CASE WHEN valide AND body IS NOT NULL THEN body->>'$.role' END) AS role_txt, (CASE WHEN valide AND body IS NOT NULL THEN body->>'$.telephone' END) AS telephone_txt, (CASE WHEN valide AND body IS NOT NULL THEN body->>'$.email' END) AS email_txt, (CASE WHEN valide AND body IS NOT NULL THEN body->>'$.entreprise' END) AS entreprise_txt, (CASE WHEN valide AND body IS NOT NULL THEN body->>'$.specialite' END) AS specialite_txt, EXISTS (SELECT 1 FROM intervenants t WHERE t.id = k.cible) AS found FROM k),
m AS (SELECT d.*, nom_txt AS nom, prenom_txt AS prenom, role_txt AS role, telephone_txt AS telephone, email_txt AS email, entreprise_txt AS entreprise, specialite_txt AS specialite, received_at AS updated_at,
             CASE WHEN decision <> 200 THEN 'acces' WHEN NOT valide THEN 'format' WHEN NOT found THEN 'introuvable'
                  WHEN nom_txt IS NULL OR prenom_txt IS NULL THEN 'requis' WHEN COALESCE(length(nom_txt) > 100, false) OR COALESCE(length(prenom_txt) > 100, false) OR COALESCE(length(role_txt) > 100, false) OR COALESCE(length(telephone_txt) > 20, false) OR COALESCE(length(email_txt) > 150, false) OR COALESCE(length(entreprise_txt) > 150, false) OR COALESCE(length(specialite_txt) > 100, false) THEN 'valeur' END AS motif FROM d),
w AS (SELECT m.*, last_value(CASE WHEN motif IS NULL THEN seq END IGNORE NULLS)
                  OVER (PARTITION BY cible ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS last_ok FROM m)
SELECT w.seq, w.cible, CASE WHEN w.motif IS NULL THEN 'applique' ELSE 'refuse' END AS resultat, w.motif, CASE WHEN w.last_ok IS NOT NULL THEN a.nom ELSE o.nom END AS nom, CASE WHEN w.last_ok IS NOT NULL THEN a.prenom ELSE o.prenom END AS prenom, CASE WHEN w.last_ok IS NOT NULL THEN a.role ELSE o.role END AS role, CASE WHEN w.last_ok IS NOT NULL THEN a.telephone ELSE o.telephone END AS telephone, CASE WHEN w.last_ok IS NOT NULL THEN a.email ELSE o.email END AS email, CASE WHEN w.last_ok IS NOT NULL THEN a.entreprise ELSE o.entreprise END AS entreprise, CASE WHEN w.last_ok IS NOT NULL THEN a.specialite ELSE o.specialite END AS specialite
FROM w LEFT JOIN m a ON a.seq = w.last_ok LEFT JOIN intervenants o ON o.id = w.cible
