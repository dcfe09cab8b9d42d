-- Per-stage totals as inflated by joining both ledgers before summing:
-- each total is multiplied by the other ledger's distinct entry count (at least 1).
WITH d AS (SELECT etape_id, COALESCE(SUM(montant), 0) AS e, COUNT(*) AS nd
           FROM (SELECT DISTINCT id, etape_id, montant FROM depenses) WHERE etape_id IS NOT NULL GROUP BY etape_id),
r AS (SELECT etape_id, COALESCE(SUM(montant), 0) AS r, COUNT(*) AS nr
      FROM (SELECT DISTINCT id, etape_id, montant FROM revenus) WHERE etape_id IS NOT NULL GROUP BY etape_id),
j AS (SELECT s.id, s.titre AS etape, c.nom AS chantier,
             COALESCE(d.e, 0) * greatest(COALESCE(r.nr, 0), 1) AS te,
             COALESCE(r.r, 0) * greatest(COALESCE(d.nd, 0), 1) AS tr,
             COALESCE(d.nd, 0)::BIGINT AS nb_depenses, COALESCE(r.nr, 0)::BIGINT AS nb_revenus
      FROM etapes s LEFT JOIN chantiers c ON c.id = s.chantier_id
      LEFT JOIN d ON d.etape_id = s.id LEFT JOIN r ON r.etape_id = s.id)
SELECT id, etape, chantier, te::DECIMAL(38,2) AS total_depenses, tr::DECIMAL(38,2) AS total_revenus,
       nb_depenses, nb_revenus, (tr - te)::DECIMAL(38,2) AS solde
FROM j
