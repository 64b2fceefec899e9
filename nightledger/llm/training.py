"""Selection and sampling of labelled documents for classifier training."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

from nightledger.llm.tables import written

# Hold out 20% of the documents from training to evaluate accuracy.
HELD_OUT = "crc32(string(doc_id)) % 5 = 0"


def select_training_labels(labels_df: DataFrame, label_col: str) -> DataFrame:
    """Return `doc_id` and `label` for documents outside the holdout set."""
    return labels_df.where(f"not ({HELD_OUT})").select(
        "doc_id", col(label_col).alias("label")
    )


def sample_labelled_documents(
    docs_df: DataFrame, labels_df: DataFrame, max_rows: int
) -> DataFrame:
    """Sample up to `max_rows` documents by lowest hash (`draw`), returning `doc_id`, `text`, `label` and `draw`.

    Labels other than 0 and 1 are ignored, and documents with conflicting labels are dropped. Duplicate `doc_id`s
    are resolved by keeping the lexicographically greatest text.
    """
    valid_df = labels_df.selectExpr("doc_id", "int(label) as label").where(
        "label in (0, 1)"
    )
    label_range_df = valid_df.groupBy("doc_id").agg(
        expr("min(label) as label"), expr("max(label) as greatest")
    )
    eligible_df = label_range_df.where("label = greatest").join(
        docs_df.select("doc_id"), "doc_id", "left_semi"
    )
    eligible_df = written(
        eligible_df.selectExpr(
            "doc_id", "label", "shiftrightunsigned(xxhash64(doc_id), 1) as draw"
        ),
        "labels",
    )
    # A sorted limit sends every partition's top rows to one task, so prefilter to about twice the required fraction.
    candidates_df = eligible_df.where(
        col("draw") <= 2.0**63 * (2 * max_rows + 100) / max(eligible_df.count(), 1)
    )
    sample_df = candidates_df.orderBy("draw", "doc_id").limit(max_rows)
    texts_df = docs_df.selectExpr("doc_id", "coalesce(text, '') as text").join(
        broadcast(sample_df), "doc_id"
    )
    return texts_df.groupBy("doc_id", "label", "draw").agg(expr("max(text) as text"))
