"""Document quality scoring with a byte-level convolutional network."""

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, octet_length

from nightledger.llm.byte_network import ByteNetwork, fit_network
from nightledger.llm.tables import written
from nightledger.llm.training import sample_labelled_documents
from nightledger.llm.words import map_text_batches

ACCEPT_THRESHOLD = 0.3
MAX_TRAINING_ROWS = 8_000
MAX_TRAINING_BYTES = 48 << 20


def train_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    max_bytes: int = MAX_TRAINING_BYTES,
    steps: int = 500,
) -> ByteNetwork:
    """Train the quality classifier on a random sample of documents with a 0/1 `label`, joined on `doc_id`.

    The sample is collected to the driver and capped at `max_rows` untruncated texts and `max_bytes` in total. Texts
    larger than `max_bytes // 16` are skipped. With no training examples, the network scores every text 0.5.
    """
    sample = sample_labelled_documents(docs, labels, max_rows).withColumn(
        "bytes", octet_length("text")
    )
    sample = written(sample.where(f"bytes <= {max_bytes // 16}"), "labelled")
    cumulative_bytes = F.sum("bytes").over(Window.orderBy("draw", "doc_id"))
    within_budget = sample.select("doc_id", cumulative_bytes.alias("so_far")).where(
        f"so_far <= {max_bytes}"
    )
    examples = sample.join(broadcast(within_budget), "doc_id", "left_semi").withColumn(
        "text", expr("binary(text)")
    )
    examples = examples.toArrow().sort_by(
        [("draw", "ascending"), ("doc_id", "ascending")]
    )
    return fit_network(
        examples["text"].to_pylist(), examples["label"].to_numpy(), steps
    )


def score_quality(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """Add `score`, the probability that a document is high quality, based only on its full `text`. Does not shuffle.

    Null text is treated as empty, and identical texts get identical scores. An existing `score` column is replaced.
    Other columns and duplicate rows are preserved, and empty input produces empty output.
    """

    def score_batch(texts: list[str]) -> pa.Array:
        # Round off floating-point noise, which depends on the other texts in the same matrix multiplication.
        return pa.array(
            network.probabilities([text.encode() for text in texts]).round(12)
        )

    return docs.withColumn("score", map_text_batches(score_batch, "double"))
