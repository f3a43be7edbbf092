"""Machine learning models trained on issue data: severity, labels, time to close, topics and inflow."""
