-- needs: fortnight_payout
WITH plausible AS (
    SELECT * FROM telemetry WHERE max_speed_kmh BETWEEN 0 AND 250
), fair AS (
    WITH telemetry AS (FROM plausible),
         trips AS ($trips),
         daily_top_speeds AS ($daily_top_speeds),
         speed_flags AS ($speed_flags),
         daily_bonus AS ($daily_bonus),
         eligible_bonus AS ($eligible_bonus),
         severe_speed_forfeits AS ($severe_speed_forfeits)
    FROM ($fortnight_payout)
)
SELECT worker_id, fortnight, actual.payout AS paid, fair.payout AS due,
       round(due - paid, 2) AS correction
FROM fortnight_payout actual JOIN fair USING (worker_id, fortnight)
WHERE correction <> 0
