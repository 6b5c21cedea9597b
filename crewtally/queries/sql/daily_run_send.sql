-- needs: daily_run_dry, notification_delivery
SELECT * EXCLUDE (events_sent),
       round((100 * successes / nullif(events_built, 0))::DECIMAL(18, 10), 1)::DOUBLE AS success_pct
FROM daily_run_dry, (
    SELECT count(*) FILTER (ok) AS successes, count(*) FILTER (NOT ok) AS failures
    FROM notification_delivery
)
