"""Security-master jobs: listings, catalog updates and replay."""
