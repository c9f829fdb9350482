"""DataFrame -> DataFrame operators over exported telemetry."""
