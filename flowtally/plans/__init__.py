"""Ready-made queries: each takes a session and the folder holding the tables
(``<name>.parquet``) and returns the result DataFrame.  They read whole tables and
apply the operators of :mod:`flowtally.operators`."""
