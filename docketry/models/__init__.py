"""Models that predict values the rules cannot extract, and tools for exploratory analysis of decisions."""
