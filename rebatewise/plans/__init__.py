"""The jobs: one function per report or maintained table.

Each job comes in two layers: a function over DataFrames that holds the logic,
and a runner ``name(spark, tables_dir, ...)`` that reads the raw tables with
their declared schemas and applies the run parameters.
"""
