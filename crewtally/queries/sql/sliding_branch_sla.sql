-- needs: completions
SELECT branch, date_trunc('hour', completed_at) - to_hours(back) AS window_start,
       count(*) AS tickets, count(*) FILTER (in_time) AS within_sla, avg(in_time::INTEGER) AS sla_share
FROM completions, range(3) AS hours(back)
GROUP BY ALL
