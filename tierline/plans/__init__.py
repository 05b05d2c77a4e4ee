"""Jobs over a table root: each takes ``(spark, root)`` and returns a DataFrame.

``root`` is a folder holding the source tables as ``<name>.parquet``:
``place_snapshots`` (the landed raw history), ``api_pages`` (raw API
responses not yet landed) and ``column_specs`` (conform specs).  Jobs that
publish tables write them under a fresh folder below the session's
``spark.checkpoint.dir`` unless a target folder is given.

Modules:

* ``inputs``: the source tables and the newest conformed snapshot.
* ``layers``: conform by spec and publish the clustered hierarchy summary.
* ``landing``: land API responses by date, quarantine, fetch reports,
  schema inference, and the dated raw history.
* ``chain``: the daily land-conform-publish run, current-state merge and
  restart of an interrupted landing.
* ``history`` / ``history_reports``: versions, diffs, lifespans, dated
  conformed history and reports over the whole snapshot history.
* ``latest_reports`` / ``conformed_reports``: reports over the newest
  snapshot, raw or conformed.
* ``geo``, ``matching``, ``learning``: proximity, record matching, k-means
  and the type classifier.
* ``operations``: single operators of the chain runnable on their own.
* ``retention``, ``fetch``: keeping the newest dates; fetching pages.
"""
