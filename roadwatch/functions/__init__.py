"""Column expressions of the telemetry application."""
