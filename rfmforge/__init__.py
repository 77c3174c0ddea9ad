"""Customer-value analytics on Spark.

Cleans retail invoice lines, computes Recency / Frequency / Monetary per buyer, scores and segments
buyers, clusters them, and builds the sales, cohort, recommendation and contact-queue tables that a
merchant dashboard reads. Every step is a DataFrame / Spark SQL / Spark ML job.
"""

from rfmforge.session import build_session, ensure_checkpoint_dir

__all__ = ["build_session", "ensure_checkpoint_dir"]
