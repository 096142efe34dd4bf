"""Spark pipelines that build Bronze, Silver and Gold layers, marts and audits from monthly taxi trip files."""

from tripmart.config import STANDARD, MonthlyFile, RunConfig

__all__ = ["STANDARD", "MonthlyFile", "RunConfig"]
