"""Sources and sinks: line tables, text files and text reports."""
