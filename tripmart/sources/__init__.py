"""Data sources and sinks: monthly files, temporary views, and persistent and temporary tables."""
