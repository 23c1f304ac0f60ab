"""Readers: stored tables, landed text files, landing-area listings and the load log."""
