"""Structured Streaming jobs over the log topics.

Each job is a class that can run against any broker. A companion function replays the archived
messages through the job and returns its output.
"""
