"""Jobs that build and publish tables, and the named queries over a data folder."""
