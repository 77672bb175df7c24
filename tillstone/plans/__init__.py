"""The retail jobs and reports, one package per area.

In each package `queries.py` has the entry points that take a session and a folder of extracts, and the `.sql` files
state the same results in plain SQL, which the tests compare them with.
"""
