-- needs: priced_days
SELECT CASE grouping(fortnight, branch, vehicle)
            WHEN 0 THEN 'vehicle' WHEN 1 THEN 'branch' WHEN 3 THEN 'fortnight' ELSE 'all' END AS level,
       fortnight, branch, vehicle, count(DISTINCT worker_id) AS workers,
       count(DISTINCT worker_id) FILTER (gross_bonus > 0) AS earners,
       sum(b.points) AS points, sum(gross_bonus) AS cost,
       sum(gross_bonus) / nullif(sum(b.points), 0) AS cost_per_point
FROM priced_days b
GROUP BY ROLLUP (fortnight, branch, vehicle)
HAVING count(*) > 0
