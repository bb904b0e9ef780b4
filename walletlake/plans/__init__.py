"""Warehouse jobs, with one package per layer or subject area.

In each package the transformations take and return DataFrames, and ``queries`` exposes them as functions
of a session and a folder. The ``.sql`` files are independent reference implementations for the tests.
"""
