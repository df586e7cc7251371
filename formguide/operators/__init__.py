"""Reusable, league-agnostic DataFrame operators for team and game data."""
