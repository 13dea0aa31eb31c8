"""Whole jobs built from the operators: the collector, its store and reports."""
