"""Sources and sinks: raw exports, stored tables and CSV folders."""
