"""Sinks, guarded overwrites, the copy job and custom relational operators."""
