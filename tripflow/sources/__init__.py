"""Data sources and sinks: input tables, topics, stores and the search index."""
