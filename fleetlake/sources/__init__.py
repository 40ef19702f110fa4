"""Data sources and sinks: the message API, tables, lake layers and reports."""
