"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, folder) and works on what the stage before it kept; ``run`` writes
every result as Parquet under the session's checkpoint folder and reads it back for the next.
All stages but the last return the columns of documents.

In every stage a null text counts as empty, repeated rows are treated alike, documents without a
source form a source of their own, and an empty table gives an empty result. Extra columns are kept,
whatever their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rfmforge.llm import jobs
from rfmforge.llm.line_dedup import drop_repeated_lines
from rfmforge.llm.mixing import mix_sources
from rfmforge.llm.near_duplicates import drop_near_duplicates
from rfmforge.llm.packing import pack_documents
from rfmforge.llm.toxicity import score_toxicity, train_toxicity
from rfmforge.session import checkpointed


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the classifier, trained on the folder's labels, does not call toxic.

    Null and empty texts get the score of no words, as equal texts get equal scores.
    """
    model = train_toxicity(docs, jobs.table(spark, folder, "labels"))
    return score_toxicity(docs, model).where("toxicity < 0.5").select(docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that three or more of them share; emptied ones go.

    Documents that were null or empty before stay. A repeated doc_id counts as one document.
    """
    return (drop_repeated_lines(docs)
            .where((F.col("n_dropped") == 0) | F.col("text").rlike(r"\S")).select(docs.columns))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate group.

    Texts without words are linked with nothing. Of rows that repeat a doc_id, all stay or all go.
    """
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated to the target weights of their sources, in random order.

    Rows that are equal in doc_id and text get equal numbers of copies, possibly none.
    """
    return mix_sources(docs).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Training sequences: the pieces of documents in each, with their token ids.

    Null and empty texts, and every repeated row, have a piece of their own: the end id at least.
    """
    return pack_documents(docs, jobs.tokenizer("word_bpe_49k.json"), jobs.SEQUENCE_TOKENS,
                          jobs.END_ID)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_shared_lines),
    ("near_duplicates", drop_near_copies),
    ("mix_sources", mix),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = jobs.table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = checkpointed(stage(spark, docs, folder), f"corpus_{name}")
    return docs
