-- Stages of existing projects containing 'nord', the ten smallest ids.
SELECT s.id, s.titre, s.statut, c.nom AS chantier_nom, s.chantier_id
FROM etapes s JOIN chantiers c ON c.id = s.chantier_id
WHERE s.titre ILIKE '%nord%' OR s.description ILIKE '%nord%'
ORDER BY s.id LIMIT 10
