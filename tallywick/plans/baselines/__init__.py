"""Customer baselines and counterpart profiles that describe each customer's typical activity."""
