-- Accounts in total and per status.
SELECT COUNT(*)::BIGINT AS total,
       COUNT(*) FILTER (WHERE statut = 'actif')::BIGINT AS actif,
       COUNT(*) FILTER (WHERE statut = 'suspendu')::BIGINT AS suspendu,
       COUNT(*) FILTER (WHERE statut = 'en_attente')::BIGINT AS en_attente
FROM utilisateurs
