"""Cohortwise: program recommendations and questionnaire analytics for whole cohorts, on Spark."""

__version__ = "0.1.0"
