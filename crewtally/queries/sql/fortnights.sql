-- Every calendar date of the months in the data, and of those around them, with its fortnight.
WITH months AS (
    SELECT DISTINCT date_trunc('month', moment) + to_months(step) AS first_day
    FROM (
        SELECT unnest([opened_at, completed_at]) AS moment FROM services
        UNION ALL SELECT shift_date FROM shifts
    ), (VALUES (-1), (0), (1)) AS around(step)
), days AS (
    SELECT unnest(generate_series(first_day, last_day(first_day), INTERVAL 1 DAY))::DATE AS day
    FROM months
)
SELECT day, strftime(day, '%Y-%m') || if(day(day) <= 15, '-Q1', '-Q2') AS fortnight,
       min(day) OVER half AS first_day, max(day) OVER half AS last_day
FROM days
WINDOW half AS (PARTITION BY date_trunc('month', day), day(day) <= 15)
