"""Rule-based validation of whole tables and streams.

A rule set maps field paths to ordered rules.  ``validate`` turns it into
one projection of native column expressions (CASE chains, regular
expressions, higher-order array functions), so checking a table is a single
narrow stage with no Python in the row path.
"""
