-- Correct per-stage totals: each ledger aggregated by stage before the join.
WITH d AS (SELECT etape_id, COALESCE(SUM(montant), 0) AS e, COUNT(*) AS nd
           FROM (SELECT DISTINCT id, etape_id, montant FROM depenses) WHERE etape_id IS NOT NULL GROUP BY etape_id),
r AS (SELECT etape_id, COALESCE(SUM(montant), 0) AS r, COUNT(*) AS nr
      FROM (SELECT DISTINCT id, etape_id, montant FROM revenus) WHERE etape_id IS NOT NULL GROUP BY etape_id)
SELECT s.id, s.titre AS etape, c.nom AS chantier,
       COALESCE(d.e, 0)::DECIMAL(38,2) AS total_depenses, COALESCE(r.r, 0)::DECIMAL(38,2) AS total_revenus,
       COALESCE(d.nd, 0)::BIGINT AS nb_depenses, COALESCE(r.nr, 0)::BIGINT AS nb_revenus,
       (COALESCE(r.r, 0) - COALESCE(d.e, 0))::DECIMAL(38,2) AS solde
FROM etapes s LEFT JOIN chantiers c ON c.id = s.chantier_id
LEFT JOIN d ON d.etape_id = s.id LEFT JOIN r ON r.etape_id = s.id
