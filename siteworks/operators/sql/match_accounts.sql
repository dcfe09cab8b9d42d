-- Recovery probes built from the accounts, matched by email or else by name.
WITH p AS (
  SELECT id AS seq, NULL::VARCHAR AS email, ' ' || upper(nom) || ' ' AS nom, ' ' || upper(prenom) || ' ' AS prenom FROM utilisateurs
  UNION ALL
  SELECT -id, upper(email), NULL, NULL FROM utilisateurs
),
u AS (
  SELECT id, email, lower(nom) AS k_nom, lower(prenom) AS k_prenom,
         CASE WHEN strpos(email, '@') = 0 OR split_part(email, '@', 2) = '' THEN email
              ELSE left(split_part(email, '@', 1), 2)
                   || repeat('*', greatest(length(split_part(email, '@', 1)) - length(left(split_part(email, '@', 1), 2)), 3))
                   || '@' || split_part(email, '@', 2) END AS email_masque
  FROM utilisateurs
),
m AS (
  SELECT p.seq, u.id, u.email_masque FROM p JOIN u
    ON (p.email IS NOT NULL AND p.email <> '' AND u.email = lower(trim(p.email)))
    OR ((p.email IS NULL OR p.email = '') AND p.nom <> '' AND p.prenom <> ''
        AND u.k_nom = lower(trim(p.nom)) AND u.k_prenom = lower(trim(p.prenom)))
),
c AS (SELECT seq, list({'id': id, 'email_masque': email_masque} ORDER BY id) AS candidats, COUNT(*) AS n FROM m GROUP BY seq)
SELECT p.seq,
       CASE WHEN (p.email IS NULL OR p.email = '') AND NOT (COALESCE(p.nom, '') <> '' AND COALESCE(p.prenom, '') <> '') THEN 'invalide'
            WHEN c.n IS NULL THEN 'aucun' WHEN c.n = 1 THEN 'unique' ELSE 'ambigu' END AS resultat,
       COALESCE(c.candidats, []) AS candidats
FROM p LEFT JOIN c ON c.seq = p.seq
