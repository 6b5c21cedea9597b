-- needs: priced_days
WITH policies(policy, car_target, moto_target, for_target, per_point) AS (
    VALUES ('easier', 5, 4, 40, 15), ('harder', 7, 6, 40, 15),
           ('one_target', 6, 6, 40, 15), ('smoother', 6, 5, 20, 20)
), repriced AS (
    SELECT *, effective_points - if(by_car, car_target, moto_target) AS above,
           if(above >= 0, for_target + per_point * above, 0)
               * if(by_car AND ratio < 0.30, if(ratio < 0.15, 2.5, 2), 1) AS bonus
    FROM priced_days, policies
), workers AS (
    SELECT policy, fortnight, worker_id, sum(bonus) AS would_get, sum(gross_bonus) AS got
    FROM repriced
    GROUP BY ALL
)
SELECT policy, fortnight, sum(would_get) AS cost, sum(would_get - got) AS cost_change,
       count(*) FILTER (would_get > 0) AS earners,
       count(*) FILTER (would_get > got) AS better_off,
       count(*) FILTER (would_get < got) AS worse_off
FROM workers
GROUP BY ALL
