-- All expenses with project name and stage title.
SELECT d.id, d.chantier_id, d.etape_id, d.description, d.montant, d.categorie, d.date,
       c.nom AS chantier, s.titre AS etape
FROM (SELECT DISTINCT * FROM depenses) d
LEFT JOIN chantiers c ON c.id = d.chantier_id LEFT JOIN etapes s ON s.id = d.etape_id
