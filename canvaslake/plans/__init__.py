"""Whole jobs over a folder of tables: the scheduled load, audits and reports."""
