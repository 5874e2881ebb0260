"""Sources and sinks: catalog tables, files and message topics."""
