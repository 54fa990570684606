"""Incremental and streaming maintenance of the corpus tables.

Each batch of delivered lines is added to a log of lines; derived tables are
then extended by what the batch changed.  A batch with number n reads the
versions below n and writes version n, so replaying a batch after a restart
gives the same tables and never applies it twice.
"""
