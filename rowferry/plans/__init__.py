"""Batch jobs and reports, grouped by topic.

Each job takes a SparkSession and the `Locations` of its inputs, and returns a DataFrame. The logic
lives in a companion transformation that callers can apply to their own DataFrames. Jobs that write
take an `output` directory, which defaults to a new one under the cluster's shared checkpoint
directory. A ``.sql`` file next to a job holds the reference query used by the tests.
"""
