"""Sources and sinks: stored tables, JSON landing files, captured replies, CSV."""
