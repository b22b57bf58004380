"""Incrementally loaded tables.

Each job applies pending loads to its table, with one commit per load. On an existing warehouse, it
resumes from where the previous run finished or was interrupted.
"""
