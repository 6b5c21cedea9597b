-- needs: notification_events
WITH escaped AS (
    SELECT employee_id, worker_id, [
               coalesce(raw, '').replace('&', '&amp;').replace('<', '&lt;').replace('>', '&gt;')
                   .replace('"', '&quot;').replace('''', '&#39;')
               FOR raw IN [first_name, branch, day_text, whole_points::VARCHAR, bonus_text,
                           speeding_text, late_text, early_text]
           ] AS v
    FROM notification_events
)
SELECT employee_id, worker_id,
       format('<h1>Hello, {}</h1><p>{}, {}: {} points, R$ {}</p>', v[1], v[2], v[3], v[4], v[5])
           || format('<p>Speeding: {}; late: {}; left early: {}</p>', v[6], v[7], v[8]) AS html
FROM escaped
