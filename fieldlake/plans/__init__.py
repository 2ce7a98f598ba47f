"""Batch jobs that move data from the landing folders through RAW and TRUSTED to REFINED."""
