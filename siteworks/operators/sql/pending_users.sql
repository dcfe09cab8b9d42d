-- Accounts waiting for approval, oldest first.
SELECT id, email, nom, prenom, role, statut, created_at FROM utilisateurs
WHERE statut = 'en_attente' ORDER BY created_at ASC NULLS LAST, id
