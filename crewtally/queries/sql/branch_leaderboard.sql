-- needs: priced_days
WITH earners AS (
    SELECT branch, fortnight, worker_id, sum(gross_bonus) AS earned, sum(points) AS points
    FROM priced_days WHERE branch IS NOT NULL
    GROUP BY ALL HAVING earned > 0
)
SELECT branch, fortnight, worker_id, rank() OVER (contest ORDER BY earned DESC)::INTEGER AS place,
       earned AS gross_bonus, points, earned / sum(earned) OVER contest AS branch_share
FROM earners
WINDOW contest AS (PARTITION BY branch, fortnight)
QUALIFY place <= 3
