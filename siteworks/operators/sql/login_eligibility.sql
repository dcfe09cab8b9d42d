-- Login probes built from the accounts, classified by account status.
WITH p AS (
  SELECT id AS seq, ' ' || upper(email) || ' ' AS email FROM utilisateurs
  UNION ALL
  SELECT -id, 'x' || email FROM utilisateurs
)
SELECT p.seq, u.id AS utilisateur_id,
  CASE WHEN u.id IS NULL THEN 'inconnu' WHEN u.statut = 'en_attente' THEN 'EN_ATTENTE_ADMIN'
       WHEN u.statut = 'actif' THEN 'eligible' ELSE 'COMPTE_INACTIF' END AS resultat
FROM p LEFT JOIN utilisateurs u ON u.email = lower(trim(p.email))
