"""End-to-end jobs: each takes ``(spark, data_dir)`` and returns a DataFrame.

A job reads the feed tables under ``data_dir``, runs its operators, performs
the writes its purpose calls for (under the session's shared checkpoint
folder unless a location is given) and returns the result.
"""
