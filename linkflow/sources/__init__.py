"""Sources and sinks: tables, trajectory CSV, topics, the archive and the statistics store."""
