"""Expressions and small helpers used to build operators."""
