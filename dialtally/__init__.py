"""Contact-center productivity reporting on Apache Spark.

Builds agent scorecards, data quality audits, incrementally updated tables and models from call
sheets, dialer exports and payroll timecards.
"""
