-- needs: rostered_tickets
SELECT service_id, business_date, shift_kind, branch, worker_name, worker_id, vehicle, points,
       recovery_points
FROM rostered_tickets
