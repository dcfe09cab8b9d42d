-- Sign-ups: normalised email, first valid sign-up per email wins, role restricted.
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
k AS (SELECT * FROM req WHERE method = 'POST' AND route = '/api/auth/register'),
d AS (SELECT k.*, (CASE WHEN valide AND body IS NOT NULL THEN body->>'$.email' END) AS email_raw, lower(regexp_replace((CASE WHEN valide AND body IS NOT NULL THEN body->>'$.email' END), '^[\s\p{Z}\x{FEFF}\x{0B}]+|[\s\p{Z}\x{FEFF}\x{0B}]+$', '', 'g')) AS email,
             (CASE WHEN valide AND body IS NOT NULL THEN body->>'$.nom' END) AS nom, (CASE WHEN valide AND body IS NOT NULL THEN body->>'$.prenom' END) AS prenom, (CASE WHEN valide AND body IS NOT NULL THEN body->>'$.role' END) AS role FROM k),
p AS (SELECT d.*, CASE WHEN NOT valide THEN 'format' WHEN email_raw IS NULL OR email_raw = '' OR nom IS NULL OR nom = '' THEN 'requis' END AS pre,
             EXISTS (SELECT 1 FROM utilisateurs u WHERE u.email = d.email) AS taken FROM d),
w AS (SELECT p.*, MIN(CASE WHEN pre IS NULL AND NOT taken THEN seq END) OVER (PARTITION BY email) AS first_ok FROM p),
m AS (SELECT w.*, COALESCE(pre, CASE WHEN taken OR seq IS DISTINCT FROM first_ok THEN 'doublon' END) AS motif FROM w),
hw AS (SELECT COALESCE(MAX(id), 0) AS hw FROM utilisateurs)
SELECT seq, CASE WHEN motif IS NULL THEN 'applique' ELSE 'refuse' END AS resultat, motif,
       CASE WHEN motif IS NULL THEN hw + seq END AS id, CASE WHEN motif IS NULL THEN email END AS email,
       CASE WHEN motif IS NULL THEN nom END AS nom,
       CASE WHEN motif IS NULL THEN COALESCE(NULLIF(prenom, ''), '') END AS prenom,
       CASE WHEN motif IS NULL THEN CASE WHEN role = 'chef_chantier' THEN 'chef_chantier' ELSE 'utilisateur' END END AS role,
       CASE WHEN motif IS NULL THEN 'en_attente' END AS statut, CASE WHEN motif IS NULL THEN true END AS email_verifie,
       CASE WHEN motif IS NULL THEN received_at END AS created_at
FROM m, hw
