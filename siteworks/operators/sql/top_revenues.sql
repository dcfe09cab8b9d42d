-- The five largest revenues (NULL amounts first, ties by id) with the project name.
SELECT r.id, r.chantier_id, r.etape_id, r.description, r.montant, r.source, r.date, c.nom AS chantier
FROM (SELECT DISTINCT * FROM revenus ORDER BY montant DESC NULLS FIRST, id LIMIT 5) r
LEFT JOIN chantiers c ON c.id = r.chantier_id
