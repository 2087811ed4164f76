"""Jobs over a catalog folder: each takes ``(spark, root)`` plus its parameters.

``root`` is the folder holding the catalog's Parquet tables; every job reads
the tables it needs with their declared schemas and returns a DataFrame.
Jobs that write tables take an output folder, defaulting to a fresh folder
under the session's shared checkpoint root.
"""
