"""Named queries: functions of a session and a landing folder that return one DataFrame.

Each starts from the landed inputs. One that stores tables gets a new warehouse in the shared scratch space,
so queries never affect each other. The ``*_sql`` module beside each group states the same results in DuckDB's
SQL, as an independent definition that the tests compare them with.
"""
