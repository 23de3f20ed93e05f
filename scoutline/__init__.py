"""Scouting grades for baseball hitters, computed from pitch tracking data on Apache Spark."""

__version__ = "0.1.0"
