"""Structured Streaming jobs over landing folders.

Messages can arrive weeks late and must not be dropped, so watermarks cannot be used to expire
state. The streams therefore store their state in warehouse tables and make every batch idempotent.
"""
