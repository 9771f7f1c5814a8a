"""Typed scans, loads, snapshots, exports and command-body parsing."""
