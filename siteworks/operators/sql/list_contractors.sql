-- All contractors by name.
SELECT * FROM intervenants ORDER BY nom COLLATE "C" NULLS LAST, prenom COLLATE "C" NULLS LAST, id
