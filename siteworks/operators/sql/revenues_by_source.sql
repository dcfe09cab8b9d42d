-- Portfolio-wide revenue total and count per source.
SELECT source, SUM(montant)::DECIMAL(38,2) AS total, COUNT(*)::BIGINT AS nb
FROM (SELECT DISTINCT id, source, montant FROM revenus)
GROUP BY source ORDER BY total DESC NULLS FIRST
