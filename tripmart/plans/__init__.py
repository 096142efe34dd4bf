"""Batch jobs that build, store and maintain the medallion layers, marts and reports."""
