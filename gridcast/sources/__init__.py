"""Readers for stored tables, landed raw records and decision bundles, and the sinks."""
