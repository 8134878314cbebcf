"""storelens: retail, rental and customer analytics as Spark jobs.

The package is organised by layer:

* ``sources``   - declared table schemas, file-feed parsers and bulk file readers.
* ``functions`` - column expressions shared by many jobs (money, dates, text, codecs).
* ``operators`` - DataFrame-to-DataFrame transformations (reports, joins, models).
* ``plans``     - end-to-end jobs that read a data folder, run operators and write tables.
* ``streaming`` - Structured Streaming versions of the ingest and reporting jobs.
"""

__version__ = "0.1.0"
