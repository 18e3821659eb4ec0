"""Restartable runs on Structured Streaming.

Each job reads its input as a file stream, keeps its progress in a checkpoint
folder, and writes every micro-batch into a folder named by the batch id with
``overwrite``, so a retried batch replaces its own output and a stopped run
resumes after the last committed batch without losing or repeating rows.
"""
