"""Run publication: every analysis run writes its tables once under a fresh run id.

A run is staged in ``<root>/_staging/<run_id>/``, its tables are read back and checked against
the run-table contracts, and only then is the staging folder renamed to
``<root>/run_id=<run_id>/``. Readers only look at ``run_id=`` folders, so a failed run leaves no
visible partial run; an existing run folder is never overwritten (every write uses
``errorifexists`` and the final rename refuses an existing target).
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rfmforge.files import any_match, exists, file_system, remove
from rfmforge.operators import cleaning, clustering, rfm, sales, segments
from rfmforge.operators.features import log_features, yeo_johnson_features
from rfmforge.session import checkpointed, drop_stages
from rfmforge.sources.tables import SOURCE_COLUMNS

K = 4
N_QUANTILES = 5
RANDOM_STATE = 42
KMEANS_STARTS = 10


class RunExistsError(FileExistsError):
    """The target run folder already exists; runs are never overwritten."""


class ContractError(ValueError):
    """A run table does not meet its contract (columns, types, rows)."""


def new_run_id(now: dt.datetime | None = None) -> str:
    now = now or dt.datetime.now(dt.timezone.utc)
    return f"run_{now:%Y%m%d_%H%M%S}_{uuid.uuid4().hex[:4]}"


# Required columns and numeric columns of each run table.
RUN_TABLE_CONTRACTS = {
    "customers": (["CustomerID", "Recency", "Frequency", "Monetary", "R_Score", "F_Score",
                   "M_Score", "Segment", "Cluster", "KMeans_Label", "ClusterLabel"],
                  ["Recency", "Frequency", "Monetary", "R_Score", "F_Score", "M_Score",
                   "Cluster"]),
    "segment_summary": (["Segment", "CustomerCount", "MonetaryTotal", "AverageMonetary",
                         "CustomerShare", "MonetaryShare"],
                        ["CustomerCount", "MonetaryTotal", "AverageMonetary", "CustomerShare",
                         "MonetaryShare"]),
    "kmeans_evaluation": (["k", "inertia", "silhouette", "davies_bouldin"],
                          ["k", "inertia", "silhouette", "davies_bouldin"]),
    "algorithm_comparison": (["algorithm", "transform", "silhouette", "davies_bouldin",
                              "hopkins", "bic", "aic"],
                             ["silhouette", "davies_bouldin", "hopkins"]),
    "transactions": (cleaning.CLEAN_COLUMNS, ["Quantity", "UnitPrice", "TotalAmount"]),
    "monthly_summary": (sales.MONTHLY_COLUMNS,
                        ["Revenue", "Orders", "Customers", "Quantity", "AverageOrderValue"]),
    "country_summary": (["Country", "Revenue", "Orders", "Customers", "Quantity",
                         "AverageOrderValue"],
                        ["Revenue", "Orders", "Customers", "Quantity", "AverageOrderValue"]),
    "product_summary": (["StockCode", "Description", "Revenue", "Orders", "Customers",
                         "Quantity"], ["Revenue", "Orders", "Customers", "Quantity"]),
    "cohort_retention": (["CohortMonth", "Period", "Customers", "CohortSize", "RetentionRate"],
                         ["Period", "Customers", "CohortSize", "RetentionRate"]),
}

TRANSACTION_TABLES = ["transactions", "monthly_summary", "country_summary", "product_summary",
                      "cohort_retention"]


@dataclass
class RunFolder:
    root: str
    run_id: str

    @property
    def staging(self) -> str:
        return os.path.join(self.root, "_staging", self.run_id)

    @property
    def final(self) -> str:
        return os.path.join(self.root, f"run_id={self.run_id}")

    def table(self, name: str, staged: bool = True) -> str:
        return os.path.join(self.staging if staged else self.final, name)


def move(spark: SparkSession, src: str, dst: str) -> None:
    """Rename a staged folder; an existing target is never replaced."""
    fs, s = file_system(spark, src)
    _, d = file_system(spark, dst)
    if fs.exists(d):
        raise RunExistsError(dst)
    fs.mkdirs(d.getParent())
    if not fs.rename(s, d):
        raise OSError(f"could not publish {src} as {dst}")


def publish(spark: SparkSession, folder: RunFolder) -> str:
    """Make a checked staging folder visible as its run; refuses an existing run."""
    move(spark, folder.staging, folder.final)
    return folder.final


def write_table(df: DataFrame, path: str) -> None:
    df.write.mode("errorifexists").parquet(path)


_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
            T.DecimalType)


def schema_findings(name: str, schema: T.StructType) -> list[tuple]:
    """(table, check, ok, detail) rows for the columns of one run table."""
    required, numeric = RUN_TABLE_CONTRACTS[name]
    fields = {f.name: f.dataType for f in schema.fields}
    missing = [c for c in required if c not in fields]
    not_numeric = [c for c in numeric if c in fields and not isinstance(fields[c], _NUMERIC)]
    return [(name, "required_columns", not missing, ", ".join(missing)),
            (name, "numeric_columns", not not_numeric, ", ".join(not_numeric))]


def check_table_contract(spark: SparkSession, name: str, path: str) -> list[tuple]:
    """(table, check, ok, detail) rows for one run table read back from ``path``."""
    df = spark.read.parquet(path)
    has_rows = not df.isEmpty()
    return [*schema_findings(name, df.schema),
            (name, "non_empty", has_rows, "" if has_rows else "no rows")]


CONTRACT_SCHEMA = "table_name string, check string, ok boolean, detail string"


def run_contract_check(spark: SparkSession, run_dir: str, names: list[str] | None = None
                       ) -> DataFrame:
    """Read a run's tables back and check required columns, numeric columns and rows."""
    rows = []
    for name in names or list(RUN_TABLE_CONTRACTS):
        path = os.path.join(run_dir, name)
        if not exists(spark, path):
            rows.append((name, "table_present", False, "missing table"))
            continue
        rows.append((name, "table_present", True, ""))
        rows.extend(check_table_contract(spark, name, path))
    return spark.createDataFrame(rows, CONTRACT_SCHEMA)


RFM_TABLES = ["customers", "segment_summary", "kmeans_evaluation", "algorithm_comparison"]


def load_run(spark: SparkSession, run_dir: str) -> tuple[dict[str, DataFrame], DataFrame]:
    """Read a published run's tables after checking their contracts.

    The buyer tables must pass, else the load fails; the transaction tables are optional: a
    failing one is left out (the report says why) and never blocks the buyer tables.
    Returns (tables by name, contract report).
    """
    report = run_contract_check(spark, run_dir)
    failed = {r["table_name"] for r in report.where(~F.col("ok")).collect()}
    bad_rfm = [t for t in RFM_TABLES if t in failed]
    if bad_rfm:
        raise ContractError(f"run tables failing their contracts: {bad_rfm}")
    tables = {name: spark.read.parquet(os.path.join(run_dir, name))
              for name in RUN_TABLE_CONTRACTS if name not in failed}
    return tables, report


def require_contracts(report: DataFrame) -> None:
    bad = report.where(~F.col("ok")).collect()
    if bad:
        raise ContractError("; ".join(f"{r['table_name']}.{r['check']}: {r['detail']}"
                                      for r in bad))


# Every value is quoted, so that commas, quotes, line breaks and outer spaces read back unchanged.
CSV_FORMAT = {"header": True, "encoding": "UTF-8", "escape": '"', "ignoreLeadingWhiteSpace": False,
              "ignoreTrailingWhiteSpace": False}


def export_csv(df: DataFrame, path: str) -> None:
    """Write a table once as UTF-8 CSV with a header (list columns must be joined first)."""
    df.write.mode("errorifexists").options(quoteAll=True, **CSV_FORMAT).csv(path)


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a table that ``export_csv`` wrote."""
    return spark.read.schema(schema).options(multiLine=True, **CSV_FORMAT).csv(path)


def publish_tables(spark: SparkSession, root: str, tables: dict[str, DataFrame],
                   write=write_table) -> str:
    """Write ``tables`` under a fresh run id; the run's folder appears once all are written."""
    folder = RunFolder(root, new_run_id())
    for name, df in tables.items():
        write(df, folder.table(name))
    return publish(spark, folder)


def transaction_tables(clean: DataFrame, by: tuple[str, ...] = ()) -> dict[str, DataFrame]:
    """Clean lines and the four sales summaries; each summary is computed once."""
    return {"transactions": clean,
            "monthly_summary": checkpointed(sales.monthly_summary(clean, by), "monthly"),
            "country_summary": checkpointed(sales.country_summary(clean, by), "country"),
            "product_summary": checkpointed(sales.product_summary(clean, by), "product"),
            "cohort_retention": sales.cohort_retention(clean, by)}


def export_transaction_tables(clean: DataFrame, folder: RunFolder) -> DataFrame:
    """Write clean lines and the four sales summaries, refusing when revenue does not reconcile.

    Returns (table_name, rows) per written table.
    """
    tables = transaction_tables(clean)
    summaries = [tables[n] for n in ("monthly_summary", "country_summary", "product_summary")]
    sales.assert_reconciled(sales.reconcile(clean, *summaries))
    spark = clean.sparkSession
    counts = []
    for name, df in tables.items():
        path = folder.table(name)
        write_table(df, path)
        counts.append((name, spark.read.parquet(path).count()))
    drop_stages(*summaries)
    return spark.createDataFrame(counts, "table_name string, rows bigint")


@dataclass
class RunResult:
    run_id: str
    run_dir: str
    customers: DataFrame
    record: DataFrame


def batch_rfm_run(spark: SparkSession, raw: DataFrame, output_root: str,
                  run_id: str | None = None, reference_us: int | None = None,
                  evaluation_ks: list[int] | None = None) -> RunResult:
    """Full batch analysis of raw invoice lines, published as one immutable run.

    ``raw`` is the schema-checked invoice-line table; the run record fingerprints all of it and
    the analysis reads its eight source columns. Steps: cleaning with
    statistics, RFM, scores, segments, K-Means (k = 4, ten starts), evaluation over k = 2..15,
    algorithm comparison, sales summaries (written only after reconciliation), run record.
    The fitted K-Means model is kept with its scaler, and every start with whether it converged.
    """
    folder = RunFolder(output_root, run_id or new_run_id())
    if exists(spark, folder.final) or exists(spark, folder.staging):
        raise RunExistsError(folder.final)
    try:
        passed = checkpointed(cleaning.cleaning_pass(raw.select(*SOURCE_COLUMNS)),
                              "cleaning_pass")
        clean = cleaning.clean_from_pass(passed)
        stats = cleaning.cleaning_stats_from_pass(passed)
        write_table(stats, folder.table("cleaning_stats"))
        latest = cleaning.reference_micros(clean)
        ref = reference_us if reference_us is not None else (latest or 0) + 86_400_000_000
        table = checkpointed(rfm.rfm_table(clean, ref), "rfm")
        customers = rfm.segment_customers(rfm.score_rfm(table, N_QUANTILES))
        feats = checkpointed(log_features(table), "log_features")
        powers = checkpointed(yeo_johnson_features(table), "yj_features")
        ks = evaluation_ks or list(range(2, 16))
        # One search over every k (and k = 4) serves the run's clusters, the evaluation and
        # the comparison: equal seeds and features give the same k = 4 model.
        fits = clustering.kmeans_fits(feats, sorted(set(ks) | {K}), RANDOM_STATE, KMEANS_STARTS)
        fitted = {"log": (feats, fits[K], clustering.gmm_fit(feats, K, RANDOM_STATE)),
                  "yeo-johnson": (powers, clustering.kmeans_fits(powers, [K], RANDOM_STATE,
                                                                 KMEANS_STARTS)[K],
                                  clustering.gmm_fit(powers, K, RANDOM_STATE))}
        labels = checkpointed(fits[K].labels, "kmeans_labels")
        tiers = checkpointed(clustering.cluster_tiers(labels, table, K), "kmeans_tiers")
        out = (customers.join(labels, "CustomerID")
               .join(F.broadcast(tiers.select("Cluster", "KMeans_Label")), "Cluster")
               .select(*customers.columns, "Cluster", "KMeans_Label",
                       F.col("KMeans_Label").alias("ClusterLabel")))
        comparison = clustering.compare_algorithms(fitted, RANDOM_STATE)
        write_table(out, folder.table("customers"))
        write_table(segments.segment_summary(customers), folder.table("segment_summary"))
        write_table(clustering.kmeans_model_table(fits[K].model, table, tiers),
                    folder.table("kmeans_model"))
        write_table(clustering.mixture_starts({t: f[2] for t, f in fitted.items()}, spark),
                    folder.table("gmm_starts"))
        write_table(clustering.evaluate_ks(feats, {k: fits[k] for k in ks}),
                    folder.table("kmeans_evaluation"))
        write_table(comparison, folder.table("algorithm_comparison"))
        export_transaction_tables(clean, folder)
        require_contracts(run_contract_check(spark, folder.staging))
        record = run_records(raw, clean, comparison, F.lit(folder.run_id), F.lit(ref))
        record.coalesce(1).write.json(folder.table("run_record"))
        publish(spark, folder)
        drop_stages(passed, table, feats, powers, labels, tiers)
    except Exception:
        remove(spark, folder.staging)
        raise
    return RunResult(folder.run_id, folder.final,
                     spark.read.parquet(folder.table("customers", staged=False)),
                     read_records(spark, folder.table("run_record", staged=False)))


RECORD_SCHEMA = ("run_id string, input_rows bigint, clean_rows bigint, customers bigint, "
                 "orders bigint, first_date timestamp_ntz, last_date timestamp_ntz, "
                 "fingerprint string, k int, n_quantiles int, random_state int, "
                 "kmeans_silhouette double, kmeans_davies_bouldin double")
RECORD_COLUMNS = [c.split()[0] for c in RECORD_SCHEMA.split(", ")]


def run_records(raw: DataFrame, clean: DataFrame, comparison: DataFrame, run_id: Column,
                reference_us: Column, by: tuple[str, ...] = ()) -> DataFrame:
    """One record for each group of ``by``: input, reference time, parameters, headline quality."""
    own = comparison.where((F.col("algorithm") == "kmeans") & (F.col("transform") == "log"))
    own = own.select(*by, F.col("silhouette").alias("kmeans_silhouette"),
                     F.col("davies_bouldin").alias("kmeans_davies_bouldin"))
    record = cleaning.input_profile(clean, by)
    for part in (cleaning.table_fingerprint(raw, "raw", by), own):
        record = record.join(part, list(by)) if by else record.join(F.broadcast(part), how="inner")
    return record.select(
        *by, run_id.alias("run_id"), F.col("row_count").alias("input_rows"),
        F.col("rows").alias("clean_rows"), "customers", F.col("invoices").alias("orders"),
        "first_date", "last_date", "fingerprint", F.lit(K).alias("k"),
        F.lit(N_QUANTILES).alias("n_quantiles"), F.lit(RANDOM_STATE).alias("random_state"),
        "kmeans_silhouette", "kmeans_davies_bouldin",
        F.timestamp_micros(reference_us).cast("timestamp_ntz").alias("reference_time"))


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Run records under ``path``, which may name many runs by a pattern."""
    return spark.read.schema(RECORD_SCHEMA + ", reference_time timestamp_ntz").json(path)


def find_run(spark: SparkSession, root: str, fingerprint: str, table: str) -> str | None:
    """Folder of the latest published run that analysed the same input and holds ``table``."""
    if not any_match(spark, os.path.join(root, "run_id=*", "run_record")):
        return None
    same = read_records(spark, os.path.join(root, "run_id=*", "run_record")).where(
        F.col("fingerprint") == fingerprint)
    for row in same.select("run_id").orderBy(F.desc("run_id")).toLocalIterator():
        folder = RunFolder(root, row["run_id"])
        if exists(spark, folder.table(table, staged=False)):
            return folder.final
    return None


def publish_buyers(spark: SparkSession, root: str, raw: DataFrame, tables: dict[str, DataFrame]
                   ) -> str:
    """Publish some tables of an analysis of ``raw``, with a record that names this input."""
    folder = RunFolder(root, new_run_id())
    for name, df in tables.items():
        write_table(df, folder.table(name))
    (cleaning.table_fingerprint(raw, "raw")
     .select(F.lit(folder.run_id).alias("run_id"), F.col("row_count").alias("input_rows"),
             "fingerprint").coalesce(1).write.json(folder.table("run_record")))
    return publish(spark, folder)
