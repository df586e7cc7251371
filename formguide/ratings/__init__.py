"""Opponent-adjusted ratings solved jointly for all teams, instead of weighted by rank in a single pass."""
