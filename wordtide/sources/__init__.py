"""Data sources and sinks: text files, topics and schema-validated tables."""
