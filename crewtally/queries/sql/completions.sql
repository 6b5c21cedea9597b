-- Completed tickets of a known branch, and whether each met the service level.
SELECT *, completed_at::DATE AS service_date,
       completed_at < coalesce(opened_at, service_date) + INTERVAL 90 MINUTE AS in_time
FROM services
WHERE branch IS NOT NULL AND completed_at IS NOT NULL
