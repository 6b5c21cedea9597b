SELECT branch, service_type, count(*) AS estimated_rows, sum(count(*)) OVER ()::BIGINT AS total_rows
FROM services
WHERE branch IS NOT NULL AND service_type IS NOT NULL
GROUP BY branch, service_type
QUALIFY estimated_rows > total_rows / 1000
