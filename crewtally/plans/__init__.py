"""Jobs that combine operators with stored tables or the gateway. Each is safe to rerun."""
