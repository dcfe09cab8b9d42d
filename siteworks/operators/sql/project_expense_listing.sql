-- Every expense with its project's expense total.
SELECT d.*, SUM(COALESCE(montant, 0)) OVER (PARTITION BY chantier_id)::DECIMAL(38,2) AS total
FROM (SELECT DISTINCT * FROM depenses) d
