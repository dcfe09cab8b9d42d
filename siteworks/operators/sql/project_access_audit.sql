-- For everyone involved in a project, whether the service would open its budget page to them.
WITH involved AS (
  SELECT id AS chantier_id, createur_id AS utilisateur_id, true AS createur, 0 AS docs, 0 AS comments FROM chantiers
  UNION ALL SELECT chantier_id, uploader_id, false, 1, 0 FROM chantier_documents
  UNION ALL SELECT e.chantier_id, c.utilisateur_id, false, 0, 1
            FROM (SELECT DISTINCT id, etape_id, utilisateur_id FROM commentaires) c JOIN etapes e ON e.id = c.etape_id
)
SELECT i.chantier_id, i.utilisateur_id, bool_or(createur) AS createur, CAST(SUM(docs) AS BIGINT) AS nb_documents,
       CAST(SUM(comments) AS BIGINT) AS nb_commentaires,
       CASE WHEN ANY_VALUE(u.id) IS NULL THEN 401
            WHEN ANY_VALUE(u.statut) IS DISTINCT FROM 'actif' THEN 403
            WHEN ANY_VALUE(u.role) = 'admin' THEN 200
            WHEN ANY_VALUE(p.id) IS NULL THEN 404
            WHEN ANY_VALUE(u.role) IN ('chef_chantier', 'utilisateur') THEN 200
            ELSE 403 END AS decision
FROM involved i LEFT JOIN utilisateurs u ON u.id = i.utilisateur_id LEFT JOIN chantiers p ON p.id = i.chantier_id
WHERE i.utilisateur_id IS NOT NULL
GROUP BY i.chantier_id, i.utilisateur_id
