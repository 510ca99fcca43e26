"""Traffic analysis by client, volume and time."""
