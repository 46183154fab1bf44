"""DataFrame operators: cleaning, loading, analyses, reports, checks and mining."""
