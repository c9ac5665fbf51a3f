"""Sources and sinks: tables, the page snapshot, feed files, exports."""
