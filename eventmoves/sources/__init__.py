"""Readers, raw-feed clean-up, landed-file parsers, sinks and stored layouts."""
