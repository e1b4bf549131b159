"""Jobs of the library. Each public job takes ``(spark, root, **params)`` where
``root`` is the folder holding the archive's tables, and returns a DataFrame.
DataFrame-level building blocks are exposed beside them so that jobs compose."""
