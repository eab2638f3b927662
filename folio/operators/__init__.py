"""DataFrame-to-DataFrame steps: typing, checks, lookups, enrichment, booking state."""
