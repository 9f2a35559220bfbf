"""Stand-alone scripts that Spark pipes rows through (``SELECT TRANSFORM ... USING``)."""
