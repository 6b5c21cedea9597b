-- needs: named_events
SELECT row_number() OVER (
           ORDER BY full_name NULLS FIRST, worker_id, worker_name NULLS FIRST, branch NULLS FIRST,
                    whole_points, bonus_text
       )::INTEGER AS position,
       worker_id, worker_name, first_name, branch, day_text, whole_points, bonus_text,
       speeding_text, late_text, early_text,
       if(lost_fortnight, absence_loss_text, NULL) AS absence_loss_text,
       nullif(lateness_loss_text, '0.00') AS lateness_loss_text
FROM named_events
QUALIFY position <= 3
