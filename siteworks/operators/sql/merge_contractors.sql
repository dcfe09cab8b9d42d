-- People entered several times: same names and a shared detail, directly or through other entries.
WITH RECURSIVE p AS (
  SELECT id, trim(regexp_replace(strip_accents(lower(nom)), '[\s\p{Z}]+', ' ', 'g')) AS nom,
         trim(regexp_replace(strip_accents(lower(prenom)), '[\s\p{Z}]+', ' ', 'g')) AS prenom,
         nullif(trim(regexp_replace(strip_accents(lower(email)), '[\s\p{Z}]+', ' ', 'g')), '') AS email,
         nullif(trim(regexp_replace(strip_accents(lower(telephone)), '[\s\p{Z}]+', ' ', 'g')), '') AS telephone,
         nullif(trim(regexp_replace(strip_accents(lower(entreprise)), '[\s\p{Z}]+', ' ', 'g')), '') AS entreprise
  FROM intervenants
),
link AS (
  SELECT a.id AS a, b.id AS b FROM p a JOIN p b ON a.nom = b.nom AND a.prenom = b.prenom
  WHERE a.email = b.email OR a.telephone = b.telephone OR a.entreprise = b.entreprise
),
reach AS (
  SELECT id, id AS other FROM p
  UNION
  SELECT r.id, l.b FROM reach r JOIN link l ON l.a = r.other
)
SELECT id, MIN(other) AS id_retenu, COUNT(*) AS nb_fiches FROM reach GROUP BY id
