"""Batch jobs that read input paths, apply operators, write results and reports, and return the result.

Jobs are idempotent: rerunning with the same input overwrites the output with the same rows, so an interrupted job
can simply be restarted.
"""
