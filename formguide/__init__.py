"""Opponent-adjusted team form for baseball and football, computed with Spark."""

__version__ = "0.1.0"
