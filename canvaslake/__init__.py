"""canvaslake: Spark jobs for the pixel-placement logs of a shared online canvas.

Two editions of the canvas (2017 and 2022) publish their placement history as
CSV shards in two different layouts.  This package ingests those shards,
converts both layouts to one canonical schema (UTC time, user, ``#RRGGBB``
colour, ``x,y`` coordinate), publishes a fact table and three narrow tables
as dated Parquet snapshots, audits every load, and runs the analyses a data
team asks of the history (activity series, pixel contention, canvas
reconstruction, user behaviour) as DataFrame jobs.

Subpackages:

* ``functions``  column expressions (time parsing, palette, coordinates, colours)
* ``operators``  DataFrame -> DataFrame transforms and analyses
* ``sources``    CSV shard scans, header checks, shard download, object listings
* ``sinks``      dated Parquet snapshots, compaction, partitioned publishing, merges
* ``plans``      whole jobs over a folder of tables: the scheduled load and reports
* ``streaming``  Structured Streaming versions of ingest and live aggregates
"""

__version__ = "0.1.0"
