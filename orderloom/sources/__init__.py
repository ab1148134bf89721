"""Data sources and sinks: raw folders, CSV deliveries, exports and stored tables."""
