SELECT DISTINCT * EXCLUDE (loaded_at) FROM services
