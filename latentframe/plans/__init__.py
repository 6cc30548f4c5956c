"""End-to-end batch jobs. Each takes a SparkSession and its inputs, and returns a DataFrame.

Jobs that write tables take an `output` directory, by default a new one under the shared directory.
Jobs expressible in SQL have a reference query in `sql/<job>.sql`, which the tests compare against.
"""
