"""Data sources and sinks: input tables, stored tables, Kafka topics and scratch space."""
