"""Data sources and sinks: datasets, HTTP services, text files, scratch directories and tables."""
