"""studyflow: a Spark pipeline for medical study-registry records.

Raw CSV exports, landed API page files and partner-database rows are staged
append-only, cleaned with native Spark column expressions while every data
problem is logged, upserted into normalized Parquet tables, and reported on.
"""

__version__ = "0.1.0"
