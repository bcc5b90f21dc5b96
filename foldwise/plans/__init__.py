"""End-to-end jobs. Each takes a SparkSession and the `source` of its input tables, and returns a DataFrame.

Jobs that write data also take an `output` directory. Where a job can be expressed in SQL, a
reference `.sql` file with the job's name is stored alongside it, and the tests compare the two results.
"""
