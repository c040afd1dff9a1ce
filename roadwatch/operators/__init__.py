"""DataFrame operators of the telemetry application."""
