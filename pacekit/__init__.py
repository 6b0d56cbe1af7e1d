"""pacekit: Spark-native cleaning, ranking and profiling of race results.

The package is organised by what a data team touches:

* ``functions``  - column expressions (parsing dirty text, derived values, bands)
* ``sources``    - reading result tables, landed CSV lines and CSV files
* ``operators``  - reusable DataFrame operators (ranks, histories, lookups, dedup)
* ``plans``      - the batch jobs built from them (ranking, profiles, summaries, ingest)
* ``streaming``  - Structured Streaming jobs over the results feed and user records
"""

__version__ = "0.1.0"
