-- Project budget with per-category and per-source breakdown lists (sorted by key, NULL first).
WITH d AS (SELECT DISTINCT id, chantier_id, categorie, montant FROM depenses),
r AS (SELECT DISTINCT id, chantier_id, source, montant FROM revenus),
dc AS (SELECT chantier_id, categorie, COUNT(*)::BIGINT AS nb_depenses, COALESCE(SUM(montant), 0)::DECIMAL(38,2) AS total_depenses,
              COALESCE(MAX(montant), 0)::DECIMAL(15,2) AS max_depense FROM d GROUP BY ALL),
rs AS (SELECT chantier_id, source, COUNT(*)::BIGINT AS nb_revenus, COALESCE(SUM(montant), 0)::DECIMAL(38,2) AS total_revenus,
              COALESCE(MAX(montant), 0)::DECIMAL(15,2) AS max_revenu FROM r GROUP BY ALL),
dl AS (SELECT chantier_id, SUM(total_depenses) AS utilise, SUM(nb_depenses) AS nb_depenses,
              list({'categorie': categorie, 'nb_depenses': nb_depenses, 'total_depenses': total_depenses, 'max_depense': max_depense}
                   ORDER BY categorie NULLS FIRST) AS lst FROM dc GROUP BY chantier_id),
rl AS (SELECT chantier_id, SUM(total_revenus) AS revenu, SUM(nb_revenus) AS nb_revenus,
              list({'source': source, 'nb_revenus': nb_revenus, 'total_revenus': total_revenus, 'max_revenu': max_revenu}
                   ORDER BY source NULLS FIRST) AS lst FROM rs GROUP BY chantier_id),
b AS (SELECT c.id AS chantier_id, CAST(COALESCE(c.budget_total, c.budget, 0) AS DECIMAL(15,2)) AS alloue,
             CAST(COALESCE(dl.utilise, 0) AS DECIMAL(38,2)) AS utilise, CAST(COALESCE(rl.revenu, 0) AS DECIMAL(38,2)) AS revenu,
             COALESCE(dl.nb_depenses, 0)::BIGINT AS nb_depenses, COALESCE(rl.nb_revenus, 0)::BIGINT AS nb_revenus,
             COALESCE(dl.lst, []) AS depenses_par_categorie, COALESCE(rl.lst, []) AS revenus_par_source
      FROM chantiers c LEFT JOIN dl ON dl.chantier_id = c.id LEFT JOIN rl ON rl.chantier_id = c.id)
SELECT chantier_id, alloue, utilise, revenu, CAST(revenu - utilise AS DECIMAL(38,2)) AS solde,
       CAST(alloue - utilise AS DECIMAL(38,2)) AS reste,
       CASE WHEN alloue > 0 THEN
         CAST(sign(CAST(utilise * 100 AS HUGEINT))
              * ((abs(CAST(utilise * 100 AS HUGEINT)) * 20000 + CAST(alloue * 100 AS HUGEINT))
                 // (2 * CAST(alloue * 100 AS HUGEINT))) AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2))
       ELSE 0 END :: DECIMAL(38,2) AS pourcentage_utilise,
       nb_depenses, nb_revenus, depenses_par_categorie, revenus_par_source
FROM b
