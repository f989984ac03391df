"""Sources and sinks: topic records, CSV drops, the JSON lake, the totals
store and the fact warehouse."""
