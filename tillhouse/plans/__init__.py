"""Multi-step jobs: layer refreshes, catalog, exports and incremental loads."""
