"""Audits of the stored tables, and of the rows that a batch-committing loader would have lost."""
