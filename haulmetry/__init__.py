"""Batch and streaming analytics for telemetry from trucks and their onboard phones."""

__version__ = "0.1.0"
