"""Detect and redact credentials using regex candidates filtered by a random forest classifier.

The fitted forest is compiled to a column expression, so a scan is a single pass that uses only
built-in Spark functions and needs no shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.documents import unique_column_name, with_text
from riskloom.llm.expressions import exclusive_prefix_sums
from riskloom.llm.forests import Forest
from riskloom.llm.secret_candidates import build_corpus_dictionary, features, pieces
from riskloom.llm.secret_examples import generate_findings
from riskloom.operators.classifiers import fit, random_forest, training_set
from riskloom.runtime import checkpoint_to_shared_folder

REDACTION = "[SECRET]"
_FINDING_COLUMNS = ["value", "before", "after", "path"]


@dataclass(frozen=True)
class SecretScanner:
    """Secret detector that scores candidates using a word dictionary and a random forest."""

    dictionary: Sequence[str]
    forest: Forest

    @classmethod
    def fit(
        cls,
        findings: DataFrame,
        dictionary: Sequence[str],
        n_trees: int = 20,
        depth: int = 8,
    ) -> "SecretScanner":
        """Train on all labelled findings, skipping those with a null ``value`` or ``label``.

        A finding has the candidate ``value``, the text ``before`` and ``after`` it, the ``path`` of
        its document, and a ``label`` that is 1 for a true secret and 0 for a false positive.
        """
        checkpointed = checkpoint_to_shared_folder(
            findings.select(*_FINDING_COLUMNS, "label")
        )
        examples = checkpointed.dropna(subset=["value", "label"]).select(
            F.xxhash64(*_FINDING_COLUMNS, "label").alias("key"),
            F.col("label").cast("double"),
            features(F.struct(*_FINDING_COLUMNS), dictionary).alias("features"),
        )
        with training_set(examples, "key") as train:
            model = fit(random_forest(n_trees, depth), train)
        return cls(dictionary, Forest.of(findings.sparkSession, model))

    @classmethod
    def for_corpus(
        cls, docs: DataFrame, findings: DataFrame | None = None
    ) -> "SecretScanner":
        """Fit a scanner with a dictionary built from ``docs``, defaulting to synthetic findings."""
        dictionary = build_corpus_dictionary(docs)
        if findings is None:
            findings = generate_findings(docs.sparkSession, dictionary)
        return cls.fit(findings, dictionary)

    def scan(
        self, docs: DataFrame, threshold: float = 0.5, path_col: str = "source"
    ) -> DataFrame:
        """Return the ``doc_id``, ``n_candidates`` and detected ``secrets`` for each row.

        Each secret has zero-based ``start`` and ``end`` character offsets and a ``probability``
        of at least ``threshold``. The secret value itself is not included in the result.

        Null or empty text has no candidates, and a null or missing ``path_col`` column is treated
        as an empty path. Rows are scanned independently, so duplicate rows and null ids are
        preserved. Other columns are ignored, and empty input returns no rows.
        """
        scored_docs, segments_col = self._judged(docs, path_col)
        segments = F.coalesce(segments_col, F.array())
        lengths = F.transform(
            segments, lambda seg: F.length(F.concat_ws("", seg.gap, seg.value))
        )

        def to_span(segment: Column, offset: Column) -> Column:
            start = offset + F.length(segment.gap)
            bounds = [
                start.alias("start"),
                (start + F.length(segment.value)).alias("end"),
            ]
            return F.struct(*bounds, segment.probability.alias("probability"))

        candidates = F.zip_with(segments, exclusive_prefix_sums(lengths), to_span)
        return scored_docs.select(
            "doc_id",
            F.greatest(F.size(segments) - 1, F.lit(0))
            .cast("long")
            .alias("n_candidates"),
            F.filter(candidates, lambda span: span.probability >= threshold).alias(
                "secrets"
            ),
        )

    def redact(
        self, docs: DataFrame, threshold: float = 0.5, path_col: str = "source"
    ) -> DataFrame:
        """Return all rows, replacing each secret that ``scan`` detects with ``[SECRET]``.

        Null text stays null. ``n_chars`` is updated, and other columns pass through.
        """
        scored_docs, segments_col = self._judged(docs, path_col)

        def redact_segment(segment: Column) -> Column:
            redacted = F.when(segment.probability >= threshold, REDACTION).otherwise(
                segment.value
            )
            return F.concat_ws("", segment.gap, redacted)

        return with_text(
            scored_docs, F.array_join(F.transform(segments_col, redact_segment), "")
        ).drop(segments_col)

    def _judged(self, docs: DataFrame, path_col: str) -> tuple[DataFrame, str]:
        """Add a column of scored text segments and return the DataFrame and that column's name."""
        segments_col = unique_column_name(docs, "pieces")
        path = (F.col(path_col) if path_col in docs.columns else F.lit(None)).cast(
            "string"
        )

        def score_segment(segment: Column) -> Column:
            probability = self.forest.probability(features(segment, self.dictionary))
            score = F.when(segment.value.isNotNull(), probability).alias("probability")
            return F.struct(
                segment.gap.alias("gap"), segment.value.alias("value"), score
            )

        segments = pieces(F.col("text").cast("string"), path)
        return (
            docs.withColumn(segments_col, F.transform(segments, score_segment)),
            segments_col,
        )
