"""Jobs that build, store, export, refresh, scale and inspect the feature tables."""
