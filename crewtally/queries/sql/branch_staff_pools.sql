WITH RECURSIVE postings AS (
    SELECT DISTINCT worker_id, branch FROM shifts ANTI JOIN excluded_workers USING (worker_id)
    WHERE worker_id IS NOT NULL AND branch IS NOT NULL
), reach AS (
    SELECT branch, branch AS reached FROM postings
    UNION
    SELECT reach.branch, there.branch
    FROM reach JOIN postings here ON here.branch = reached JOIN postings there USING (worker_id)
)
SELECT reach.branch, min(reached) AS pool, count(*) FILTER (reached = reach.branch) AS branch_workers,
       count(DISTINCT reached) AS pool_branches, count(DISTINCT worker_id) AS pool_workers
FROM reach JOIN postings ON postings.branch = reached
GROUP BY reach.branch
