"""landreg: Spark jobs that turn quarterly real-estate registry files into clean tables and city timelines.

Subpackages:

- ``functions``: column expressions decoding floor counts, ROC dates, file paths and CSV lines;
- ``sources``: file listings, two-header CSV lines, ZIP archives, download manifests;
- ``operators``: DataFrame-to-DataFrame steps (tower filter, nesting, reports, sketches, models);
- ``sinks``: JSON array part files;
- ``plans``: whole jobs (files or archives to city JSON, the SQL form of the tower query);
- ``streaming``: incremental ingestion of arriving files.
"""

__version__ = "0.1.0"
