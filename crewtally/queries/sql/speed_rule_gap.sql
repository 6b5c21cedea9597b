-- needs: priced_days, trips
WITH judged AS (
    SELECT *, (SELECT max(speed) FROM trips t
               WHERE t.worker_id = b.worker_id AND trip_date = business_date) AS top_speed
    FROM priced_days b
)
SELECT fortnight, vehicle, count(*) AS bonus_rows,
       count(*) FILTER (by_car AND top_speed >= 96) AS applied_rows,
       count(*) FILTER (top_speed > 90) AS stated_rows,
       sum(if(by_car AND top_speed >= 96, gross_bonus, 0)) AS applied_loss,
       sum(if(top_speed > 90, gross_bonus, 0)) AS stated_loss
FROM judged
GROUP BY ALL
