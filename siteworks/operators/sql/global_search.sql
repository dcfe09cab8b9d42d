-- The three searches together with the number of rows returned.
WITH f AS (
  (SELECT 'chantier' AS entite, id, nom AS libelle FROM chantiers
   WHERE nom ILIKE '%nord%' OR adresse ILIKE '%nord%' OR description ILIKE '%nord%' ORDER BY id LIMIT 10)
  UNION ALL
  (SELECT 'etape', s.id, s.titre FROM etapes s JOIN chantiers c ON c.id = s.chantier_id
   WHERE s.titre ILIKE '%nord%' OR s.description ILIKE '%nord%' ORDER BY s.id LIMIT 10)
  UNION ALL
  (SELECT 'intervenant', id, nom FROM intervenants
   WHERE nom ILIKE '%nord%' OR prenom ILIKE '%nord%' OR role ILIKE '%nord%' OR entreprise ILIKE '%nord%' ORDER BY id LIMIT 10)
)
SELECT entite, id, libelle, (COUNT(*) OVER ())::BIGINT AS total FROM f
