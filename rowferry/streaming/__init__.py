"""Structured Streaming jobs.

Each job has a class whose `apply` method processes one micro-batch, and a function that runs it on its inputs.
State is stored in tables under the job's `output` directory, alongside the checkpoint. Rerunning a job
with the same `output` resumes it. Results are independent of input order and batch boundaries.
A ``.sql`` file next to a job defines its expected result in plain SQL for the tests.
"""
