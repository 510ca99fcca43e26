"""Bot detection rules and reports on the detected bot traffic."""
