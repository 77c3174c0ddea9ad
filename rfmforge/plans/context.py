"""One analysis context per (session, input folder): the shared stages of a run.

The clean lines and the scored buyer table feed most jobs. A context builds each stage once per
session and input folder and keeps it in the reliable checkpoint folder, so that forty summaries
read one materialized table instead of re-cleaning the raw lines each time, and so that retried
tasks see exactly the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rfmforge.files import file_system
from rfmforge.operators import cleaning, rfm, segments
from rfmforge.session import checkpointed, ensure_checkpoint_dir
from rfmforge.sources import tables

_CONTEXTS: dict[tuple[str, str], tuple[list, "AnalysisContext"]] = {}


class AnalysisContext:
    """Lazily built, materialized stages of one analysis over an input folder."""

    def __init__(self, spark: SparkSession, folder: str, quantiles: int = 5):
        self.spark = spark
        self.folder = folder
        self.quantiles = quantiles
        self.stages: dict[str, object] = {}
        ensure_checkpoint_dir(spark)

    def stage(self, name: str, build):
        if name not in self.stages:
            self.stages[name] = build()
        return self.stages[name]

    def path(self, table: str) -> str:
        return tables.table_path(self.folder, table)

    # Inputs -----------------------------------------------------------------------------------
    def raw(self) -> DataFrame:
        return tables.read_txn_lines(self.spark, self.path("txn_lines"))

    def source(self) -> DataFrame:
        return self.raw().select(*tables.SOURCE_COLUMNS)

    def uploads(self) -> DataFrame:
        return tables.read_upload_cells(self.spark, self.path("upload_cells"))

    def status_events(self) -> DataFrame:
        return tables.read_status_events(self.spark, self.path("status_events"))

    def strategies(self) -> DataFrame:
        return tables.read_segment_strategies(self.spark, self.path("segment_strategies"))

    def templates(self) -> DataFrame:
        return tables.read_message_templates(self.spark, self.path("message_templates"))

    # Stages -----------------------------------------------------------------------------------
    def clean(self) -> DataFrame:
        """Clean purchase lines, materialized once."""
        return self.stage("clean", lambda: checkpointed(cleaning.clean_transactions(self.source())))

    def reference_us(self) -> int:
        """Reference time: greatest clean InvoiceDate plus 24 hours, in epoch microseconds."""
        def build():
            latest = cleaning.reference_micros(self.clean())
            return None if latest is None else latest + 86_400_000_000
        return self.stage("reference_us", build)

    def rfm(self) -> DataFrame:
        def build():
            ref = self.reference_us()
            if ref is None:
                ref = 0
            return checkpointed(rfm.rfm_table(self.clean(), ref))
        return self.stage("rfm", build)

    def scored(self) -> DataFrame:
        return self.stage("scored", lambda: checkpointed(
            rfm.score_rfm(self.rfm(), self.quantiles)))

    def monetary_p75(self) -> float | None:
        """Exact 75th percentile of buyer Monetary (threshold of the contact queue)."""
        return self.stage("monetary_p75", lambda: segments.monetary_threshold(self.rfm(), 0.75))

    def customers(self) -> DataFrame:
        """Scored buyers with their rule segment."""
        return self.stage("customers", lambda: rfm.segment_customers(self.scored()))


def _input_state(spark: SparkSession, folder: str) -> list[tuple]:
    """Time of the last change, files and bytes of every table in the folder."""
    fs, path = file_system(spark, folder)
    state = []
    for status in fs.listStatus(path):
        content = fs.getContentSummary(status.getPath())
        state.append((status.getPath().getName(), status.getModificationTime(),
                      content.getFileCount(), content.getLength()))
    return sorted(state)


def context(spark: SparkSession, folder: str) -> AnalysisContext:
    """The session's context for ``folder``; a new one once its tables have changed."""
    key = (spark.sparkContext.applicationId, folder)
    state = _input_state(spark, folder)
    if key not in _CONTEXTS or _CONTEXTS[key][0] != state:
        _CONTEXTS[key] = state, AnalysisContext(spark, folder)
    return _CONTEXTS[key][1]
