-- Each ticket's newest accepted change, with a summary of all its accepted changes.
-- needs: ticket_feed_ingest
SELECT parsed.* EXCLUDE (reject_reason), changed_at,
       min(changed_at) OVER ticket AS first_changed_at,
       count(DISTINCT changed_at) OVER ticket AS changes
FROM ticket_feed_ingest parsed JOIN ticket_feed USING (feed_seq)
WHERE reject_reason IS NULL
WINDOW ticket AS (PARTITION BY parsed.service_id)
QUALIFY row_number() OVER (ticket ORDER BY changed_at DESC, feed_seq DESC) = 1
