"""Sources and sinks: CSV feeds read by position, raw-layer refresh, warehouse table paths and views."""
