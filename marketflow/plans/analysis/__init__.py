"""Reports and time-series analysis of staged bars and downloaded price files."""
