"""Batch and streaming Spark jobs that publish a customs database.

The package turns the raw tables of a customs declaration system (declaration
headers and their children, credit and guarantee accounts, the versioned
tariff and its notes, versioned code lists) into publication tables: a monthly
revenue report, the printable tariff book, account statements, daily change
extracts, code-list snapshots and a set of control and monitoring reports.

Layout:

* ``sources``   -- reading input tables, replacing output tables, run artifacts
* ``operators`` -- reusable DataFrame -> DataFrame building blocks
* ``functions`` -- column expressions (text cleaning, money and rate labels)
* ``plans``     -- the table jobs, each a lazy DataFrame plan
* ``streaming`` -- Structured Streaming versions of three running aggregates
"""

__version__ = "0.1.0"
