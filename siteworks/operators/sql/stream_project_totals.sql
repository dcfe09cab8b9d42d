-- Final per-project ledger totals after both ledgers have arrived.
WITH m AS (SELECT 'd' AS k, id, chantier_id, montant FROM (SELECT DISTINCT id, chantier_id, montant FROM depenses)
           UNION ALL SELECT 'r', id, chantier_id, montant FROM (SELECT DISTINCT id, chantier_id, montant FROM revenus))
SELECT chantier_id,
       COALESCE(SUM(CASE WHEN k = 'd' THEN montant END), 0)::DECIMAL(38,2) AS utilise,
       COALESCE(SUM(CASE WHEN k = 'r' THEN montant END), 0)::DECIMAL(38,2) AS revenu,
       COUNT(*) FILTER (WHERE k = 'd')::BIGINT AS nb_depenses,
       COUNT(*) FILTER (WHERE k = 'r')::BIGINT AS nb_revenus
FROM m GROUP BY chantier_id
