"""Data quality and governance: defaults, constraint checks, validated loading and erasure."""
