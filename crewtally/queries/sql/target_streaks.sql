-- needs: worker_day_bonus
WITH days AS (
    SELECT worker_id, business_date, max(target_bonus) > 0 AS hit FROM worker_day_bonus GROUP BY ALL
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY worker_id ORDER BY business_date)
              - row_number() OVER (PARTITION BY worker_id, hit ORDER BY business_date) AS island
    FROM days
), streaks AS (
    SELECT worker_id, count(*) AS hits, min(business_date) AS began, max(business_date) AS ended,
           row_number() OVER (PARTITION BY worker_id ORDER BY hits DESC, began) AS place
    FROM islands WHERE hit
    GROUP BY worker_id, island
), workers AS (
    SELECT worker_id, count(*) AS scored_days, count(*) FILTER (hit) AS hit_days,
           max(business_date) AS latest
    FROM days GROUP BY ALL
)
SELECT w.worker_id, scored_days, hit_days, coalesce(best.hits, 0) AS longest_streak,
       best.began AS longest_from, best.ended AS longest_to,
       coalesce(ongoing.hits, 0) AS current_streak
FROM workers w
LEFT JOIN streaks best ON best.worker_id = w.worker_id AND best.place = 1
LEFT JOIN streaks ongoing ON ongoing.worker_id = w.worker_id AND ongoing.ended = latest
