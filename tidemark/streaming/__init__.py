"""Structured Streaming jobs: raw bar upserts, tick landing and tick analytics.

Every job reads new files from a landing folder with an explicit schema,
keeps its progress in a checkpoint folder, and commits progress only after
its output is written, so a stopped job resumes without losing or repeating
input.  ``available_now`` runs process what is present and stop, which is
how a scheduled (batch-like) run of a stream works.
"""
