"""Runnable jobs: functions of a session and the folder holding the tracking tables."""
