"""Sources and sinks: table scans, vendor payloads, versioned and CSV writers."""
