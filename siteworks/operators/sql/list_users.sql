-- All account profiles, newest first.
SELECT id, email, nom, prenom, role, statut, created_at FROM utilisateurs ORDER BY created_at DESC NULLS FIRST, id
