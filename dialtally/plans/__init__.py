"""The scorecard and the other batch reports.

Each report is a transformation from DataFrames to a DataFrame. A corresponding job takes
``(spark, data_dir)``, runs it on a directory of raw tables and writes any persistent outputs.
"""
