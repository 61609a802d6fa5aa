"""Structured Streaming jobs that keep tables current as rows arrive.

Every micro-batch is written with ``foreachBatch`` to folders that it alone
owns. A replay after a failure rewrites those folders, and readers resolve
versions by rules that do not depend on the order of arrival, so each row
counts exactly once.
"""
