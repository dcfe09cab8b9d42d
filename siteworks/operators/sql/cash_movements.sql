-- Both ledgers as one list of movements.
SELECT 'depense' AS type, id, date, montant FROM (SELECT DISTINCT id, date, montant FROM depenses)
UNION ALL
SELECT 'revenu' AS type, id, date, montant FROM (SELECT DISTINCT id, date, montant FROM revenus)
