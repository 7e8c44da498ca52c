"""Spark ML models that complement the rule-based scoring or serve as challenger models."""
