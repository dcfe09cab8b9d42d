-- Access decision of every distinct logged request.
SELECT r.seq, r.actor_id,
  (CASE WHEN r.path = '/api/auth/register' THEN 200
        WHEN u.id IS NULL THEN 401
        WHEN u.statut IS DISTINCT FROM 'actif' THEN 403
        WHEN starts_with(r.path, '/api/admin/') AND u.role IS DISTINCT FROM 'admin' THEN 403
        WHEN (starts_with(r.path, '/api/budget/depenses') OR starts_with(r.path, '/api/budget/revenus')
              OR starts_with(r.path, '/api/depenses'))
             AND COALESCE(u.role IN ('admin', 'chef_chantier'), false) = false THEN 403
        ELSE 200 END)::INTEGER AS decision
FROM (SELECT DISTINCT * FROM api_requests) r LEFT JOIN utilisateurs u ON u.id = r.actor_id
