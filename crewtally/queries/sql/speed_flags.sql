-- needs: trips
SELECT worker_id, trip_date,
       max(if(speed >= 96, 1, 0)) AS speeding, max(if(speed >= 120, 1, 0)) AS severe_speeding
FROM trips
GROUP BY ALL
