"""tessera: sales-territory operations and applied modelling on Spark DataFrames.

The package is organised by layer:

* ``functions``  - column expressions (postal codes, territory names, word shape).
* ``sources``    - table loading with declared schemas, request-sheet and queue
  file parsing, snapshot and log writers.
* ``operators``  - reusable relational building blocks (keep-latest, substring
  join, checked broadcast, change application) and the custom algorithms that
  Spark has no built-in for (graph frontier search, lineup frontier, per-group
  forests, sequence tagger).
* ``plans``      - the domain jobs: territory realignment, renumbering,
  delisting, request sheets, owner queue, role hierarchy, migration
  reconciliation, forecasting, lineups and name extraction.
* ``streaming``  - Structured Streaming drivers for the request and queue folders.
"""

__version__ = "0.1.0"
