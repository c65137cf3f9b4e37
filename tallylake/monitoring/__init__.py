"""Data quality monitoring: check result history, current state and the quality gate.

The same code handles a single load's results and a log collected from many installations.
"""
