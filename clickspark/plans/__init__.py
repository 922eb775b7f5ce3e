"""End-to-end plans from click logs to feature tables and scores."""
