-- needs: worker_day_bonus, branch_day_metrics
WITH goals AS (
    FROM unnest([70, 80, 85, 90, 95]) AS sla(min_sla_pct),
         unnest([0, 10, 20, 30]) AS recovery(min_recovery_pct)
)
SELECT min_sla_pct, min_recovery_pct,
       count(DISTINCT service_date || m.branch) AS passing_branch_days,
       coalesce(sum(gross_bonus), 0) AS released_bonus,
       count(DISTINCT worker_id) FILTER (gross_bonus > 0) AS paid_workers
FROM goals
LEFT JOIN branch_day_metrics m
  ON headcount >= 4 AND 100 * within_sla >= min_sla_pct * tickets
 AND 100 * round(recovery_rate * tickets) >= min_recovery_pct * tickets
LEFT JOIN worker_day_bonus b ON b.branch = m.branch AND business_date = service_date
GROUP BY ALL
