"""Point-in-time customer features, computed from the data available at each event's timestamp."""
