-- Expense count, total (NULL as 0) and largest amount per project and category.
SELECT chantier_id, categorie, COUNT(*)::BIGINT AS nb_depenses,
       COALESCE(SUM(montant), 0)::DECIMAL(38,2) AS total_depenses,
       COALESCE(MAX(montant), 0)::DECIMAL(15,2) AS max_depense
FROM (SELECT DISTINCT id, chantier_id, categorie, montant FROM depenses)
GROUP BY chantier_id, categorie
