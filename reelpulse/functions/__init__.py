"""Column expressions shared by the jobs: text cleanup, parsing and scoring.

Everything here returns a ``Column`` built from Spark's own functions, so it
runs inside the JVM, in whole-stage generated code where Spark supports it.
"""
