-- needs: named_events
SELECT * EXCLUDE (full_name) FROM named_events
