-- Every stage with its contractors sorted by id; an empty list when none.
WITH crews AS (
  SELECT l.etape_id, list({'id': i.id, 'nom': i.nom, 'prenom': i.prenom, 'role': i.role} ORDER BY i.id) AS intervenants
  FROM (SELECT DISTINCT etape_id, intervenant_id FROM etape_intervenants) l JOIN intervenants i ON i.id = l.intervenant_id GROUP BY l.etape_id
)
SELECT s.id, s.chantier_id, s.titre, s.statut, s.ordre, COALESCE(c.intervenants, []) AS intervenants
FROM etapes s LEFT JOIN crews c ON c.etape_id = s.id
