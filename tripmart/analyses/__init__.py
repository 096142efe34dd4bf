"""Analyses that extend the two mart reports: revenue, demand, durations, zones and estimates."""
