"""Reading click logs and storing results."""
