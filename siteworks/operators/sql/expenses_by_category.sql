-- Portfolio-wide expense total and count per category.
SELECT categorie, SUM(montant)::DECIMAL(38,2) AS total, COUNT(*)::BIGINT AS nb
FROM (SELECT DISTINCT id, categorie, montant FROM depenses)
GROUP BY categorie ORDER BY total DESC NULLS FIRST
