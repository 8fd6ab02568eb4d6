"""DataFrame operators: cleaning, series windows, indicators, screens."""
