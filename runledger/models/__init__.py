"""Models trained on historical runs and their logs. Each is saved to and loaded from a directory."""
