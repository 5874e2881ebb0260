"""Jobs that read and write lakehouse tables, and the named queries over a table folder."""
