"""Structured Streaming jobs that incrementally update stored layers, audits and marts.

Duplicates can arrive months later and event times can be decades in the future, so no job sets a
watermark or drops late data. State holds the distinct trips of one reporting period.
"""
