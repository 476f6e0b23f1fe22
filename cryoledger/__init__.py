"""Spark jobs that curate biobank exports and answer questions on them.

The package turns raw identity, tracker, blood-draw, aliquot and extract feeds into typed
tables, then answers lookups (patients, aliquots, visit preparation) and builds the cumulative
enrolment and sample-collection reports. Every job is a DataFrame plan; nothing is collected
to the driver except bounded metadata such as a data dictionary or a list of series names.

Modules:

- ``codebooks``: code-to-label maps, sample-type synonyms and volumes.
- ``functions``: column expressions (decoding, date parsing, name splitting, availability).
- ``operators``: reusable DataFrame operators (union by name, dictionary cast, zero-filled grid,
  running totals, connected components).
- ``sources``: raw-table, CSV, workbook and JDBC readers, and the versioned Parquet table sink.
- ``plans``: the curation, lookup, inventory, quality and report jobs.
- ``streaming``: Structured Streaming versions of the draw curation and its derived tables.
- ``jobs``: one entry point per job taking ``(spark, source_dir)``.
"""
