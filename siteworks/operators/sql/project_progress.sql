-- Stage counts by status and completion percentage per project.
WITH s AS (SELECT chantier_id, COUNT(*) AS total,
                  COUNT(*) FILTER (WHERE statut = 'non_commence') AS non_commence,
                  COUNT(*) FILTER (WHERE statut = 'en_cours') AS en_cours,
                  COUNT(*) FILTER (WHERE statut = 'termine') AS termine
           FROM etapes GROUP BY chantier_id)
SELECT c.id AS chantier_id, c.nom, c.statut,
       COALESCE(total, 0)::BIGINT AS total, COALESCE(non_commence, 0)::BIGINT AS non_commence,
       COALESCE(en_cours, 0)::BIGINT AS en_cours, COALESCE(termine, 0)::BIGINT AS termine,
       CASE WHEN COALESCE(total, 0) > 0
            THEN floor(CAST(termine AS DOUBLE) / CAST(total AS DOUBLE) * 100.0 + 0.5) ELSE 0 END::INTEGER AS progression
FROM chantiers c LEFT JOIN s ON s.chantier_id = c.id
