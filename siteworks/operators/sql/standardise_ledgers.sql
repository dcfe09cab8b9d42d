-- Both ledgers as one, each entry once, with the faults found in it.
WITH entries AS (
  SELECT DISTINCT 'depense' AS registre, id, chantier_id, etape_id, date, montant, categorie AS text FROM depenses
  UNION ALL
  SELECT DISTINCT 'revenu', id, chantier_id, etape_id, date, montant, source FROM revenus
)
SELECT e.registre, e.id, e.chantier_id, e.etape_id, e.date, e.montant,
       COALESCE(nullif(trim(regexp_replace(strip_accents(lower(e.text)), '[\s\p{Z}]+', ' ', 'g')), ''), 'autre') AS nature,
       list_filter([CASE WHEN e.date IS NULL THEN 'date' END,
                    CASE WHEN e.etape_id IS NOT NULL AND s.id IS NULL THEN 'etape' END,
                    CASE WHEN s.chantier_id <> e.chantier_id THEN 'etape_autre_projet' END,
                    CASE WHEN e.montant IS NULL THEN 'montant' END,
                    CASE WHEN c.id IS NULL THEN 'projet' END], lambda x: x IS NOT NULL) AS anomalies
FROM entries e LEFT JOIN chantiers c ON c.id = e.chantier_id LEFT JOIN etapes s ON s.id = e.etape_id
