"""Scalar column expressions for text, time, gears, positions, JSON and pattern matching."""
