-- Budget use and balance of every project, with exact decimal arithmetic.
-- The percentage is rounded half away from zero in whole hundredths:
-- round(10000 U / A) = sign(U) * ((20000 |U| + A) // (2 A)), U and A in cents.
WITH d AS (SELECT DISTINCT id, chantier_id, montant FROM depenses),
r AS (SELECT DISTINCT id, chantier_id, montant FROM revenus),
dt AS (SELECT chantier_id, CAST(COALESCE(SUM(montant), 0) AS DECIMAL(38,2)) AS utilise, COUNT(*) AS nb_depenses
       FROM d GROUP BY chantier_id),
rt AS (SELECT chantier_id, CAST(COALESCE(SUM(montant), 0) AS DECIMAL(38,2)) AS revenu, COUNT(*) AS nb_revenus
       FROM r GROUP BY chantier_id),
b AS (
  SELECT c.id AS chantier_id,
         CAST(COALESCE(c.budget_total, c.budget, 0) AS DECIMAL(15,2)) AS alloue,
         CAST(COALESCE(dt.utilise, 0) AS DECIMAL(38,2)) AS utilise,
         CAST(COALESCE(rt.revenu, 0) AS DECIMAL(38,2)) AS revenu,
         CAST(COALESCE(dt.nb_depenses, 0) AS BIGINT) AS nb_depenses,
         CAST(COALESCE(rt.nb_revenus, 0) AS BIGINT) AS nb_revenus
  FROM chantiers c LEFT JOIN dt ON dt.chantier_id = c.id LEFT JOIN rt ON rt.chantier_id = c.id
)
SELECT chantier_id, alloue, utilise, revenu,
       CAST(revenu - utilise AS DECIMAL(38,2)) AS solde,
       CAST(alloue - utilise AS DECIMAL(38,2)) AS reste,
       CASE WHEN alloue > 0 THEN
         CAST(sign(CAST(utilise * 100 AS HUGEINT))
              * ((abs(CAST(utilise * 100 AS HUGEINT)) * 20000 + CAST(alloue * 100 AS HUGEINT))
                 // (2 * CAST(alloue * 100 AS HUGEINT))) AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2))
       ELSE 0 END :: DECIMAL(38,2) AS pourcentage_utilise,
       nb_depenses, nb_revenus
FROM b
