"""Sources and sinks: raw tables by name, landed CSV lines, JSON event files."""
