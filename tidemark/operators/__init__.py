"""DataFrame -> DataFrame operators: cleaning, indicators, dimension upkeep, checks."""
