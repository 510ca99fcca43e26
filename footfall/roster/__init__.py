"""Scalar, array, map and fold operations on a class roster."""
