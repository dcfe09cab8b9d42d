-- Projects containing 'nord', the ten smallest ids.
SELECT id, nom, adresse, statut FROM chantiers
WHERE nom ILIKE '%nord%' OR adresse ILIKE '%nord%' OR description ILIKE '%nord%'
ORDER BY id LIMIT 10
