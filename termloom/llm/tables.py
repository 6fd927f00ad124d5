"""Read corpus tables from a data directory, where each is stored as ``NAME.parquet``.

================= ===============================================================
Table             Columns
================= ===============================================================
``documents``     ``doc_id``, ``text``, ``source`` and any additional columns
``labels``        ``doc_id``, ``quality`` and ``toxic`` (0 or 1), for some documents
``benchmark``     ``item_id``, ``text``
``pages``         ``page_id``, ``url``, ``html``
``conversations`` ``conv_id``, ``turn``, ``role``, ``text``
``embeddings``    ``vec_id``, ``embedding``
================= ===============================================================
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termloom.sources.filesystem import literal_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet with all of its columns."""
    return spark.read.parquet(literal_path(f"{data_dir}/{name}.parquet"))
