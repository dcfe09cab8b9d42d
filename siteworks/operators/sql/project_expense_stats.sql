-- Expense total (NULL when all amounts are NULL) and count per project and category.
SELECT chantier_id, categorie, SUM(montant)::DECIMAL(38,2) AS total, COUNT(*)::BIGINT AS count
FROM (SELECT DISTINCT id, chantier_id, categorie, montant FROM depenses)
GROUP BY chantier_id, categorie
