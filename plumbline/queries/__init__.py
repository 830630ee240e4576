"""Ready-made queries: functions of a session and the location of the input tables, by subject.

A query that stores tables does so in a new lake in the session's checkpoint folder, so every call starts
from the given tables alone. To keep a lake of your own up to date, call the jobs in ``plumbline.plans``.
"""
