"""Jobs over a landing folder of raw tables: each takes ``(spark, folder)`` and returns a DataFrame,
writing what it publishes under the session's output folder."""
