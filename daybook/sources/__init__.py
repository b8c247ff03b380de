"""Sources and sinks: landed JSON snapshots and table reads and writes."""
