-- Comments of existing authors with the author's name.
SELECT k.id, k.etape_id, k.utilisateur_id, k.contenu, k.created_at, u.nom, u.prenom
FROM (SELECT DISTINCT * FROM commentaires) k JOIN utilisateurs u ON u.id = k.utilisateur_id
