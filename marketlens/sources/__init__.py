"""Input readers, schemas and sinks."""

from marketlens.sources.published import Publication, load_published
from marketlens.sources.schemas import TABLE_SCHEMAS
from marketlens.sources.sinks import export_csv, write_table
from marketlens.sources.sql_files import run_sql_file
from marketlens.sources.tables import Tables, read_csv, read_parquet

__all__ = ["TABLE_SCHEMAS", "Publication", "Tables", "export_csv", "load_published", "read_csv", "read_parquet",
           "run_sql_file", "write_table"]
