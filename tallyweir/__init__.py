"""Counts, joins and changelogs over keyed record streams, built on PySpark."""

__version__ = "0.1.0"
