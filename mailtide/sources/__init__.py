"""Sources and sinks: input tables, line streams, result tables and saved models."""
