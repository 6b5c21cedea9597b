-- needs: completions
SELECT branch, service_date, count(*) AS tickets, count(*) FILTER (in_time) AS within_sla,
       within_sla / tickets AS sla_share,
       count(*) FILTER (service_group = 2 AND status = 3) / tickets AS recovery_rate,
       (SELECT count(DISTINCT r.worker_id) FROM shifts r
        WHERE r.branch = c.branch AND r.shift_date = c.service_date) AS headcount
FROM completions c
GROUP BY branch, service_date
