-- Every row breaking a required, length, value, duplicate-key or reference rule.
SELECT DISTINCT * FROM (
  SELECT 'utilisateurs' AS "table", id, NULL::BIGINT AS id2, 'requis' AS regle, 'nom' AS colonne FROM utilisateurs WHERE nom IS NULL
  UNION ALL SELECT 'utilisateurs' AS "table", id, NULL::BIGINT AS id2, 'requis' AS regle, 'prenom' AS colonne FROM utilisateurs WHERE prenom IS NULL
  UNION ALL SELECT 'utilisateurs' AS "table", id, NULL::BIGINT AS id2, 'requis' AS regle, 'email' AS colonne FROM utilisateurs WHERE email IS NULL
  UNION ALL SELECT 'utilisateurs', id, NULL::BIGINT AS id2, 'longueur', 'nom' FROM utilisateurs WHERE length(nom) > 100
  UNION ALL SELECT 'utilisateurs', id, NULL::BIGINT AS id2, 'longueur', 'prenom' FROM utilisateurs WHERE length(prenom) > 100
  UNION ALL SELECT 'utilisateurs', id, NULL::BIGINT AS id2, 'longueur', 'email' FROM utilisateurs WHERE length(email) > 150
  UNION ALL SELECT 'utilisateurs', id, NULL::BIGINT AS id2, 'valeur', 'role' FROM utilisateurs WHERE role IS NOT NULL AND role NOT IN ('admin', 'chef_chantier', 'utilisateur')
  UNION ALL SELECT 'utilisateurs', id, NULL::BIGINT AS id2, 'valeur', 'statut' FROM utilisateurs WHERE statut IS NOT NULL AND statut NOT IN ('actif', 'en_attente', 'suspendu')
  UNION ALL SELECT 'utilisateurs', id, NULL::BIGINT AS id2, 'doublon', 'id' FROM utilisateurs GROUP BY id HAVING COUNT(*) > 1
  UNION ALL SELECT 'chantiers' AS "table", id, NULL::BIGINT AS id2, 'requis' AS regle, 'nom' AS colonne FROM chantiers WHERE nom IS NULL
  UNION ALL SELECT 'chantiers' AS "table", id, NULL::BIGINT AS id2, 'requis' AS regle, 'adresse' AS colonne FROM chantiers WHERE adresse IS NULL
  UNION ALL SELECT 'chantiers', id, NULL::BIGINT AS id2, 'longueur', 'nom' FROM chantiers WHERE length(nom) > 150
  UNION ALL SELECT 'chantiers', id, NULL::BIGINT AS id2, 'valeur', 'statut' FROM chantiers WHERE statut IS NOT NULL AND statut NOT IN ('non_commence', 'en_cours', 'termine', 'suspendu')
  UNION ALL SELECT 'chantiers', id, NULL::BIGINT AS id2, 'doublon', 'id' FROM chantiers GROUP BY id HAVING COUNT(*) > 1
  UNION ALL SELECT 'intervenants' AS "table", id, NULL::BIGINT AS id2, 'requis' AS regle, 'nom' AS colonne FROM intervenants WHERE nom IS NULL
  UNION ALL SELECT 'intervenants' AS "table", id, NULL::BIGINT AS id2, 'requis' AS regle, 'prenom' AS colonne FROM intervenants WHERE prenom IS NULL
  UNION ALL SELECT 'intervenants', id, NULL::BIGINT AS id2, 'longueur', 'nom' FROM intervenants WHERE length(nom) > 100
  UNION ALL SELECT 'intervenants', id, NULL::BIGINT AS id2, 'longueur', 'prenom' FROM intervenants WHERE length(prenom) > 100
  UNION ALL SELECT 'intervenants', id, NULL::BIGINT AS id2, 'longueur', 'email' FROM intervenants WHERE length(email) > 150
  UNION ALL SELECT 'intervenants', id, NULL::BIGINT AS id2, 'doublon', 'id' FROM intervenants GROUP BY id HAVING COUNT(*) > 1
  UNION ALL SELECT 'etapes' AS "table", id, NULL::BIGINT AS id2, 'requis' AS regle, 'chantier_id' AS colonne FROM etapes WHERE chantier_id IS NULL
  UNION ALL SELECT 'etapes' AS "table", id, NULL::BIGINT AS id2, 'requis' AS regle, 'titre' AS colonne FROM etapes WHERE titre IS NULL
  UNION ALL SELECT 'etapes', id, NULL::BIGINT AS id2, 'longueur', 'titre' FROM etapes WHERE length(titre) > 200
  UNION ALL SELECT 'etapes', id, NULL::BIGINT AS id2, 'valeur', 'statut' FROM etapes WHERE statut IS NOT NULL AND statut NOT IN ('non_commence', 'en_cours', 'termine')
  UNION ALL SELECT 'etapes', id, NULL::BIGINT AS id2, 'doublon', 'id' FROM etapes GROUP BY id HAVING COUNT(*) > 1
  UNION ALL SELECT 'etape_intervenants', etape_id AS id, intervenant_id AS id2, 'doublon', 'id' FROM etape_intervenants GROUP BY etape_id, intervenant_id HAVING COUNT(*) > 1
  UNION ALL SELECT 'photos' AS "table", id, NULL::BIGINT AS id2, 'requis' AS regle, 'etape_id' AS colonne FROM photos WHERE etape_id IS NULL
  UNION ALL SELECT 'photos' AS "table", id, NULL::BIGINT AS id2, 'requis' AS regle, 'url' AS colonne FROM photos WHERE url IS NULL
  UNION ALL SELECT 'photos', id, NULL::BIGINT AS id2, 'longueur', 'url' FROM photos WHERE length(url) > 500
  UNION ALL SELECT 'photos', id, NULL::BIGINT AS id2, 'doublon', 'id' FROM photos GROUP BY id HAVING COUNT(*) > 1
  UNION ALL SELECT 'chantier_documents' AS "table", id, NULL::BIGINT AS id2, 'requis' AS regle, 'chantier_id' AS colonne FROM chantier_documents WHERE chantier_id IS NULL
  UNION ALL SELECT 'chantier_documents' AS "table", id, NULL::BIGINT AS id2, 'requis' AS regle, 'nom' AS colonne FROM chantier_documents WHERE nom IS NULL
  UNION ALL SELECT 'chantier_documents' AS "table", id, NULL::BIGINT AS id2, 'requis' AS regle, 'url' AS colonne FROM chantier_documents WHERE url IS NULL
  UNION ALL SELECT 'chantier_documents', id, NULL::BIGINT AS id2, 'longueur', 'url' FROM chantier_documents WHERE length(url) > 500
  UNION ALL SELECT 'chantier_documents', id, NULL::BIGINT AS id2, 'doublon', 'id' FROM chantier_documents GROUP BY id HAVING COUNT(*) > 1
  UNION ALL SELECT 'depenses' AS "table", id, NULL::BIGINT AS id2, 'requis' AS regle, 'chantier_id' AS colonne FROM depenses WHERE chantier_id IS NULL
  UNION ALL SELECT 'depenses' AS "table", id, NULL::BIGINT AS id2, 'requis' AS regle, 'montant' AS colonne FROM depenses WHERE montant IS NULL
  UNION ALL SELECT 'depenses', id, NULL::BIGINT AS id2, 'doublon', 'id' FROM depenses GROUP BY id HAVING COUNT(*) > 1
  UNION ALL SELECT 'revenus' AS "table", id, NULL::BIGINT AS id2, 'requis' AS regle, 'chantier_id' AS colonne FROM revenus WHERE chantier_id IS NULL
  UNION ALL SELECT 'revenus' AS "table", id, NULL::BIGINT AS id2, 'requis' AS regle, 'montant' AS colonne FROM revenus WHERE montant IS NULL
  UNION ALL SELECT 'revenus', id, NULL::BIGINT AS id2, 'doublon', 'id' FROM revenus GROUP BY id HAVING COUNT(*) > 1
  UNION ALL SELECT 'commentaires', id, NULL::BIGINT AS id2, 'doublon', 'id' FROM commentaires GROUP BY id HAVING COUNT(*) > 1
  UNION ALL SELECT 'notifications', id, NULL::BIGINT AS id2, 'doublon', 'id' FROM notifications GROUP BY id HAVING COUNT(*) > 1
  UNION ALL SELECT 'chantiers', id, NULL::BIGINT AS id2, 'reference', 'createur_id' FROM chantiers x WHERE createur_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM utilisateurs y WHERE y.id = x.createur_id)
  UNION ALL SELECT 'etapes', id, NULL::BIGINT AS id2, 'reference', 'chantier_id' FROM etapes x WHERE chantier_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM chantiers y WHERE y.id = x.chantier_id)
  UNION ALL SELECT 'etape_intervenants', etape_id AS id, intervenant_id AS id2, 'reference', 'etape_id' FROM etape_intervenants x WHERE etape_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM etapes y WHERE y.id = x.etape_id)
  UNION ALL SELECT 'etape_intervenants', etape_id AS id, intervenant_id AS id2, 'reference', 'intervenant_id' FROM etape_intervenants x WHERE intervenant_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM intervenants y WHERE y.id = x.intervenant_id)
  UNION ALL SELECT 'photos', id, NULL::BIGINT AS id2, 'reference', 'etape_id' FROM photos x WHERE etape_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM etapes y WHERE y.id = x.etape_id)
  UNION ALL SELECT 'chantier_documents', id, NULL::BIGINT AS id2, 'reference', 'chantier_id' FROM chantier_documents x WHERE chantier_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM chantiers y WHERE y.id = x.chantier_id)
  UNION ALL SELECT 'chantier_documents', id, NULL::BIGINT AS id2, 'reference', 'uploader_id' FROM chantier_documents x WHERE uploader_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM utilisateurs y WHERE y.id = x.uploader_id)
  UNION ALL SELECT 'depenses', id, NULL::BIGINT AS id2, 'reference', 'chantier_id' FROM depenses x WHERE chantier_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM chantiers y WHERE y.id = x.chantier_id)
  UNION ALL SELECT 'depenses', id, NULL::BIGINT AS id2, 'reference', 'etape_id' FROM depenses x WHERE etape_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM etapes y WHERE y.id = x.etape_id)
  UNION ALL SELECT 'revenus', id, NULL::BIGINT AS id2, 'reference', 'chantier_id' FROM revenus x WHERE chantier_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM chantiers y WHERE y.id = x.chantier_id)
  UNION ALL SELECT 'revenus', id, NULL::BIGINT AS id2, 'reference', 'etape_id' FROM revenus x WHERE etape_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM etapes y WHERE y.id = x.etape_id)
  UNION ALL SELECT 'commentaires', id, NULL::BIGINT AS id2, 'reference', 'etape_id' FROM commentaires x WHERE etape_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM etapes y WHERE y.id = x.etape_id)
  UNION ALL SELECT 'commentaires', id, NULL::BIGINT AS id2, 'reference', 'utilisateur_id' FROM commentaires x WHERE utilisateur_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM utilisateurs y WHERE y.id = x.utilisateur_id)
  UNION ALL SELECT 'notifications', id, NULL::BIGINT AS id2, 'reference', 'utilisateur_id' FROM notifications x WHERE utilisateur_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM utilisateurs y WHERE y.id = x.utilisateur_id)
)
