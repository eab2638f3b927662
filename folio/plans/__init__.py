"""Whole jobs: the gated load plan, daily loads, backfills, exports and refreshes."""
