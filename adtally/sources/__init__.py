"""Data sources and sinks: logs, rollup tables, the archive, topics, databases and JSON exports."""
