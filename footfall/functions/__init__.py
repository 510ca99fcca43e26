"""Column expressions for IP addresses, timestamps, URIs, log records, text, numbers and arrays.

All expressions run in the JVM and return null on malformed input instead of raising, even in ANSI
mode.
"""
