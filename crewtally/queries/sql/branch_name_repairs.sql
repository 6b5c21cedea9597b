-- needs: completions
SELECT branch,
       (SELECT min(p.branch) FROM branch_plan p
        WHERE lower(trim(p.branch, ' ')) = lower(trim(c.branch, ' '))) AS planned_branch,
       tickets, sla_share
FROM (
    SELECT branch, count(*) AS tickets, avg(in_time::INTEGER) AS sla_share
    FROM completions ANTI JOIN branch_plan USING (branch)
    GROUP BY branch
) c
WHERE planned_branch IS NOT NULL
