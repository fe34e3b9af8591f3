"""Spark jobs for a catalogue of venues and the pop-up stores they host.

The package is organised by what the code does:

* ``sources``    typed reads of the catalogue tables, request-log validation,
                 JSON export and the upload manifest.
* ``functions``  column expressions shared by many jobs (period parsing,
                 stored pop-up arrays, text matching, JSON body fields,
                 distributed ranking helpers).
* ``operators``  DataFrame-to-DataFrame operators grouped by domain.
* ``plans``      versioned snapshot publishing and the request-log replay.
* ``streaming``  Structured Streaming jobs that keep derived state current.
* ``jobs``       runnable jobs: each takes ``(spark, data_dir)`` and returns
                 a DataFrame, reading the catalogue tables under ``data_dir``.
"""

__version__ = "0.1.0"
