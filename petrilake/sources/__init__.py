"""Data sources and sinks: landing directories, deliveries and stored tables."""
