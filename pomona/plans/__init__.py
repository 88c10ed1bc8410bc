"""Whole jobs: the reports, the reporting batch and the load audit."""
