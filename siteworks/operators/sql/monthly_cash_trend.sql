-- The twelve latest months with entries (the undated group ranks first).
WITH m AS (
  SELECT 'd' AS k, id, date, montant FROM (SELECT DISTINCT id, date, montant FROM depenses)
  UNION ALL
  SELECT 'r' AS k, id, date, montant FROM (SELECT DISTINCT id, date, montant FROM revenus)
)
SELECT date_trunc('month', date)::DATE AS mois,
       COALESCE(SUM(CASE WHEN k = 'd' THEN montant END), 0)::DECIMAL(38,2) AS depenses,
       COALESCE(SUM(CASE WHEN k = 'r' THEN montant END), 0)::DECIMAL(38,2) AS revenus
FROM m GROUP BY 1 ORDER BY mois DESC NULLS FIRST LIMIT 12
