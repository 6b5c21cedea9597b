-- needs: daily_statement, penalty_ledger, notification_events
SELECT report_date,
       (SELECT count(*) FROM daily_statement) AS statement_rows,
       (SELECT count(DISTINCT worker_id) FROM penalty_ledger WHERE EXISTS (FROM daily_statement))
           AS penalised_workers,
       (SELECT count(*) FROM notification_events) AS events_built,
       0::BIGINT AS events_sent
FROM report
