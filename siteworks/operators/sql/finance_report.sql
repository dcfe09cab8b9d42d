-- One-row portfolio report: category and source totals, top five entries, monthly trend, totals.
WITH d AS (SELECT DISTINCT * FROM depenses),
r AS (SELECT DISTINCT * FROM revenus),
cats AS (SELECT categorie, SUM(montant)::DECIMAL(38,2) AS total, COUNT(*)::BIGINT AS nb FROM d GROUP BY categorie),
srcs AS (SELECT source, SUM(montant)::DECIMAL(38,2) AS total, COUNT(*)::BIGINT AS nb FROM r GROUP BY source),
td AS (SELECT d.*, c.nom AS chantier FROM (SELECT * FROM d ORDER BY montant DESC NULLS FIRST, id LIMIT 5) d
       LEFT JOIN chantiers c ON c.id = d.chantier_id),
tr AS (SELECT r.*, c.nom AS chantier FROM (SELECT * FROM r ORDER BY montant DESC NULLS FIRST, id LIMIT 5) r
       LEFT JOIN chantiers c ON c.id = r.chantier_id),
m AS (SELECT 'd' AS k, date, montant FROM d UNION ALL SELECT 'r', date, montant FROM r),
months AS (SELECT date_trunc('month', date)::DATE AS mois,
                  COALESCE(SUM(CASE WHEN k = 'd' THEN montant END), 0)::DECIMAL(38,2) AS depenses,
                  COALESCE(SUM(CASE WHEN k = 'r' THEN montant END), 0)::DECIMAL(38,2) AS revenus
           FROM m GROUP BY 1 ORDER BY mois DESC NULLS FIRST LIMIT 12)
SELECT
  COALESCE((SELECT list({'categorie': categorie, 'total': total, 'nb': nb}
                        ORDER BY total DESC NULLS FIRST, categorie NULLS FIRST) FROM cats), []) AS depenses_par_categorie,
  COALESCE((SELECT list({'source': source, 'total': total, 'nb': nb}
                        ORDER BY total DESC NULLS FIRST, source NULLS FIRST) FROM srcs), []) AS revenus_par_source,
  COALESCE((SELECT list({'id': id, 'chantier_id': chantier_id, 'etape_id': etape_id, 'description': description,
                         'montant': montant, 'categorie': categorie, 'date': date, 'chantier': chantier}
                        ORDER BY montant DESC NULLS FIRST, id) FROM td), []) AS top_5_depenses,
  COALESCE((SELECT list({'id': id, 'chantier_id': chantier_id, 'etape_id': etape_id, 'description': description,
                         'montant': montant, 'source': source, 'date': date, 'chantier': chantier}
                        ORDER BY montant DESC NULLS FIRST, id) FROM tr), []) AS top_5_revenus,
  COALESCE((SELECT list({'mois': mois, 'depenses': depenses, 'revenus': revenus} ORDER BY mois DESC NULLS FIRST)
            FROM months), []) AS tendance_mensuelle,
  COALESCE((SELECT SUM(total) FROM cats), 0)::DECIMAL(38,2) AS total_depenses,
  COALESCE((SELECT SUM(total) FROM srcs), 0)::DECIMAL(38,2) AS total_revenus
