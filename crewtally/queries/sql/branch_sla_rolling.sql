-- needs: completions
SELECT d.branch, d.service_date,
       count(*) FILTER (d.service_date - c.service_date < 7) AS tickets_7d,
       avg(in_time::INTEGER) FILTER (d.service_date - c.service_date < 7) AS sla_share_7d,
       avg(in_time::INTEGER) FILTER (d.service_date - c.service_date >= 7) AS previous_share_7d
FROM (SELECT DISTINCT branch, service_date FROM completions) d
JOIN completions c ON c.branch = d.branch AND d.service_date - c.service_date BETWEEN 0 AND 13
GROUP BY d.branch, d.service_date
