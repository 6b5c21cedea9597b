-- needs: winning_changes
SELECT service_id, feed_seq, changed_at, worker_id, status, completed_at, first_changed_at, changes
FROM winning_changes
