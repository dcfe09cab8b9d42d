-- Every account's masked email.
WITH p AS (SELECT id, email, split_part(email, '@', 1) AS loc, split_part(email, '@', 2) AS dom FROM utilisateurs)
SELECT id, CASE WHEN strpos(email, '@') = 0 OR dom = '' THEN email
                ELSE left(loc, 2) || repeat('*', greatest(length(loc) - length(left(loc, 2)), 3)) || '@' || dom END AS email_masque
FROM p
