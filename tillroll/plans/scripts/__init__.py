"""Stand-alone map and reduce scripts that Spark pipes rows through (``SELECT TRANSFORM``)."""
