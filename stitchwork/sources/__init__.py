"""Sources and sinks: inputs, replays, landing directories and output tables."""
