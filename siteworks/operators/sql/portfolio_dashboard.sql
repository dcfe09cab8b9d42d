-- One-row dashboard of projects, stages and contractors.
SELECT (SELECT COUNT(*) FROM chantiers)::BIGINT AS chantiers_total,
       (SELECT COUNT(*) FROM chantiers WHERE statut = 'non_commence')::BIGINT AS chantiers_non_commence,
       (SELECT COUNT(*) FROM chantiers WHERE statut = 'en_cours')::BIGINT AS chantiers_en_cours,
       (SELECT COUNT(*) FROM chantiers WHERE statut = 'termine')::BIGINT AS chantiers_termine,
       (SELECT COUNT(*) FROM chantiers WHERE statut = 'suspendu')::BIGINT AS chantiers_suspendu,
       (SELECT COUNT(*) FROM etapes)::BIGINT AS etapes_total,
       (SELECT COUNT(*) FROM etapes WHERE statut = 'non_commence')::BIGINT AS etapes_non_commence,
       (SELECT COUNT(*) FROM etapes WHERE statut = 'en_cours')::BIGINT AS etapes_en_cours,
       (SELECT COUNT(*) FROM etapes WHERE statut = 'termine')::BIGINT AS etapes_termine,
       (SELECT COUNT(*) FROM intervenants)::BIGINT AS intervenants
