"""Decode, mask and route change data capture (CDC) messages, and merge them into tables."""
