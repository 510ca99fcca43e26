"""Skew-tolerant DataFrame operators that Spark lacks. No key or group has to fit in one task."""
