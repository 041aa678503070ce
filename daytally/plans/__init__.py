"""Ready-made queries: functions of a session and a folder of tables that return a DataFrame.

The folder is never changed. A query that runs a job does so on a working copy in shared scratch
space, and returns what it reads back from there.
"""
