WITH tickets AS (
    SELECT branch, service_id, date_trunc('hour', min(opened_at)) AS opening,
           date_trunc('hour', max(completed_at)) AS closing
    FROM services
    WHERE service_id IS NOT NULL AND opened_at <= completed_at
    GROUP BY ALL
)
SELECT branch, hour_start, count(*) FILTER (opening = hour_start) AS opened,
       count(*) FILTER (closing = hour_start) AS completed,
       count(*) FILTER (closing > hour_start) AS backlog
FROM (SELECT DISTINCT branch, unnest([opening, closing]) AS hour_start FROM tickets)
JOIN tickets USING (branch)
WHERE hour_start BETWEEN opening AND closing
GROUP BY branch, hour_start
