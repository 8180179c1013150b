"""Landing files, the history store, work tables and the load log."""
