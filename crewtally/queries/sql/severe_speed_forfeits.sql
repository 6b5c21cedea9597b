-- needs: eligible_bonus
SELECT worker_id, fortnight,
       count(DISTINCT business_date) FILTER (severe_speeding = 1) AS severe_days,
       min(business_date) FILTER (severe_speeding = 1) AS first_severe_date,
       sum(net_bonus) AS forfeited
FROM eligible_bonus
GROUP BY ALL
HAVING severe_days > 0
