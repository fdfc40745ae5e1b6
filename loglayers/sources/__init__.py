"""Sources and sinks: log text, layer hand-off CSV, published tables."""
