"""Data sources and sinks: tables, landing files, topics, the prediction store and databases."""
