-- needs: worker_day_bonus, branch_day_metrics
SELECT business_date, shift_kind, b.branch, worker_name, worker_id, gross_bonus,
       coalesce(headcount >= 4 AND sla_share >= 0.9 AND recovery_rate BETWEEN 0.1 AND 1.0, false)
           AS released,
       CASE WHEN m.branch IS NULL THEN 'no_metrics' WHEN headcount < 4 THEN 'headcount'
            WHEN sla_share < 0.9 THEN 'sla' WHEN NOT released THEN 'recovery' END AS blocked_by,
       if(released, gross_bonus, 0) AS released_bonus
FROM worker_day_bonus b
LEFT JOIN branch_day_metrics m ON m.branch = b.branch AND service_date = business_date
