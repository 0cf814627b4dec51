"""Data sources and sinks: input tables, stored tables, topics, databases and text files."""
