"""Helpers for building test inputs, and reference implementations for expected results."""
