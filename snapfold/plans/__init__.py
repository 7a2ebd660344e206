"""Composite loads: one snapshot, a whole archive, quarantine, and table sinks."""
