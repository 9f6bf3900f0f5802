"""Data sources and sinks: table schemas, readers for landed files and warehouse table storage."""
