-- The five largest expenses (NULL amounts first, ties by id) with the project name.
SELECT d.id, d.chantier_id, d.etape_id, d.description, d.montant, d.categorie, d.date, c.nom AS chantier
FROM (SELECT DISTINCT * FROM depenses ORDER BY montant DESC NULLS FIRST, id LIMIT 5) d
LEFT JOIN chantiers c ON c.id = d.chantier_id
