"""Data sources and sinks: feed tables, the CSV drop folder and the warehouse."""
