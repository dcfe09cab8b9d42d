-- Each contractor's record with the stages and projects they are assigned to, earliest first.
SELECT i.*, COALESCE(a.affectations, []) AS affectations
FROM intervenants i LEFT JOIN (
  SELECT l.intervenant_id, list({'etape_id': e.id, 'titre': e.titre, 'statut': e.statut, 'date_debut': e.date_debut,
                                 'date_fin': e.date_fin, 'chantier_id': e.chantier_id, 'chantier': p.nom}
                                ORDER BY e.date_debut NULLS LAST, e.id) AS affectations
  FROM (SELECT DISTINCT * FROM etape_intervenants) l JOIN etapes e ON e.id = l.etape_id LEFT JOIN chantiers p ON p.id = e.chantier_id
  GROUP BY l.intervenant_id
) a ON a.intervenant_id = i.id
