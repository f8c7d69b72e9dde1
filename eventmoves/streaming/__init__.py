"""Structured Streaming versions of the ingest and report jobs.

Every stream appends through ``foreachBatch`` to stored tables whose rows carry the
number of their batch.  Readers reduce them to one row per key (newest-wins maxima,
distinct sets, the last computed report row), so a batch replayed after a restart from
the checkpoint changes nothing twice and loses nothing.
"""
