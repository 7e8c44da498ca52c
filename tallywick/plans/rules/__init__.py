"""Rule definitions and event scoring for behavioural patterns and spending insights."""
