"""End-to-end batch jobs.

Each takes a session, an input folder and an output folder, publishes its tables as one new version
of the output folder, and returns that version. Any of them can be stopped and run again.
"""
