"""Incremental versions of the loads and reports. Each run processes new data since the last run, then stops."""
