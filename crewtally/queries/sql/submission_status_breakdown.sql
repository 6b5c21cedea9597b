WITH sent AS (
    SELECT scope, if(scope = 'all', NULL, branch) AS branch,
           coalesce(list_position(['pending', 'approved', 'rejected'], status), 4) AS place,
           if(place = 4, 'other', status) AS status
    FROM submissions, (VALUES ('branch'), ('all')) AS scopes(scope)
    WHERE submissions.status IS NOT NULL
)
SELECT k.scope, k.branch, k.status, count(*) FILTER (s.place = k.place) AS documents,
       documents / count(*) AS share, count(*) FILTER (s.place < k.place) / count(*) AS share_before
FROM (SELECT DISTINCT * FROM sent) k
JOIN sent s ON s.scope = k.scope AND s.branch IS NOT DISTINCT FROM k.branch
GROUP BY k.scope, k.branch, k.status
