"""Readers of the shop's feeds and writers of the job outputs."""
