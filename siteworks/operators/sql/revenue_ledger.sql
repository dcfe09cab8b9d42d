-- All revenues with project name and stage title.
SELECT r.id, r.chantier_id, r.etape_id, r.description, r.montant, r.source, r.date,
       c.nom AS chantier, s.titre AS etape
FROM (SELECT DISTINCT * FROM revenus) r
LEFT JOIN chantiers c ON c.id = r.chantier_id LEFT JOIN etapes s ON s.id = r.etape_id
