-- Revenue count, total (NULL as 0) and largest amount per project and source.
SELECT chantier_id, source, COUNT(*)::BIGINT AS nb_revenus,
       COALESCE(SUM(montant), 0)::DECIMAL(38,2) AS total_revenus,
       COALESCE(MAX(montant), 0)::DECIMAL(15,2) AS max_revenu
FROM (SELECT DISTINCT id, chantier_id, source, montant FROM revenus)
GROUP BY chantier_id, source
