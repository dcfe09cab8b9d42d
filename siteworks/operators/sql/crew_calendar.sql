-- Workload of each contractor, worked out day by day and then joined into runs.
WITH need AS (
  SELECT DISTINCT l.intervenant_id, e.id, e.chantier_id, e.date_debut, e.date_fin
  FROM etape_intervenants l JOIN etapes e ON e.id = l.etape_id JOIN intervenants i ON i.id = l.intervenant_id
  WHERE e.date_debut <= e.date_fin
),
days AS (
  SELECT intervenant_id, id, chantier_id,
         CAST(unnest(generate_series(date_debut::TIMESTAMP, date_fin::TIMESTAMP, INTERVAL 1 DAY)) AS DATE) AS jour
  FROM need
),
load AS (
  SELECT intervenant_id, jour, COUNT(DISTINCT id) AS nb_etapes, COUNT(DISTINCT chantier_id) AS nb_chantiers
  FROM days GROUP BY ALL
),
runs AS (
  SELECT *, jour - CAST(ROW_NUMBER() OVER (PARTITION BY intervenant_id, nb_etapes, nb_chantiers ORDER BY jour) AS INTEGER) AS run
  FROM load
)
SELECT intervenant_id, MIN(jour) AS du, MAX(jour) AS au, nb_etapes, nb_chantiers
FROM runs GROUP BY intervenant_id, nb_etapes, nb_chantiers, run
