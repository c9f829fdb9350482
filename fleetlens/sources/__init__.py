"""Typed scans of exported telemetry and the sinks that store results."""
