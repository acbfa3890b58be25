"""Customer analytics for an online shop, on Spark.

The summary job consists of ``extract``, ``transform``, ``validate`` and ``load``; ``run_etl`` runs all four steps.
"""

from tillbook.plans.extraction import extract
from tillbook.plans.lines import Rules
from tillbook.plans.summary import transform
from tillbook.plans.validation import ValidationError, validate
from tillbook.sources.parquet import ParquetFolder
from tillbook.sources.warehouse import Warehouse

__all__ = [
    "ParquetFolder",
    "Rules",
    "ValidationError",
    "Warehouse",
    "extract",
    "transform",
    "validate",
]
