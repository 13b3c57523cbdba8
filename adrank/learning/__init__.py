"""Models trained on the event logs and stored rankings."""
