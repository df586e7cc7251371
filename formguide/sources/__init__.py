"""Read raw tables from Parquet or a SQL database, and store results safely."""

from formguide.sources.readers import (
    FolderSource,
    FrameSource,
    JdbcSource,
    Source,
    SourceLike,
    open_source,
)
from formguide.sources.stored import StoredTable

__all__ = [
    "FolderSource",
    "FrameSource",
    "JdbcSource",
    "Source",
    "SourceLike",
    "StoredTable",
    "open_source",
]
