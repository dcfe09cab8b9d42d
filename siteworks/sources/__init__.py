"""Typed table scans, snapshots, the request log, record files, photo files and exports."""
