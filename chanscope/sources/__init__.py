"""Typed reads of the operator tables, decoders for stored API bodies, and sinks."""
