"""DataFrame-to-DataFrame steps over flight deliveries and logged scores."""
