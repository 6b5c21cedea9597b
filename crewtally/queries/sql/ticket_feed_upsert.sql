-- needs: winning_changes
SELECT * EXCLUDE (loaded_at) FROM services ANTI JOIN winning_changes USING (service_id)
UNION ALL BY NAME
SELECT * EXCLUDE (changed_at, first_changed_at, changes) FROM winning_changes
