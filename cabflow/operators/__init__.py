"""DataFrame-to-DataFrame operators: cleaning, reports, rollups, quality, messages."""
