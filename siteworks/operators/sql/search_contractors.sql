-- Contractors containing 'nord', the ten smallest ids.
SELECT id, nom, prenom, role, entreprise FROM intervenants
WHERE nom ILIKE '%nord%' OR prenom ILIKE '%nord%' OR role ILIKE '%nord%' OR entreprise ILIKE '%nord%'
ORDER BY id LIMIT 10
