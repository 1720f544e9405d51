"""Runnable jobs: each takes a Spark session and the folder (or ``catalog:<db>``)
holding the source tables, reads what it needs and returns a DataFrame.

Jobs that load the report table write to ``report_location`` when given, else
to a fresh folder under the session's checkpoint folder.
"""
