"""Rejecting junk by cutoffs with a proven limit on wrongly rejected documents.

A document fails if one of its statistics exceeds a cutoff.  Cutoffs come from
labelled documents: for each group of text lengths, statistic and candidate
cutoff, an exact binomial bound tells how large the share of good documents
above it can be.  All bounds hold at once with probability ``1 - ERROR`` (each
is taken at an equal part of ``ERROR``), so cutoffs may be chosen freely as long
as their bounds add up to ``FALSE_REJECTIONS`` at most in each group.  Where
labels are too few to prove that, nothing is rejected.
"""

from __future__ import annotations

from functools import reduce
from math import exp, lgamma, log, log1p

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placestat.llm.labels import clear_labels
from placestat.llm.statistics import shares, statistics
from placestat.llm.tables import table, unused_name

#: Largest share of good documents that may be rejected in each length group.
FALSE_REJECTIONS = 0.02
#: Probability that any of the bounds fails.
ERROR = 0.05
#: A length group begins at each of these numbers of words.
LENGTHS = (0, 100, 500)
#: Candidate cutoffs of each statistic.
CUTOFFS = {
    "symbols": (0.02, 0.05, 0.1, 0.2),
    "repeated_words": (0.05, 0.1, 0.2),
    "repeated_lines": (0.1, 0.2, 0.4),
    "capitals": (0.15, 0.3, 0.5),
    "marked_words": (0.05, 0.1, 0.2, 0.4),
    "word_length": (12.0, 16.0, 24.0),
}

Cutoffs = dict[tuple[int, str], float]


def most_likely_share(failed: int, tried: int, error: float) -> float:
    """Exact (Clopper-Pearson) upper bound of a share, wrong with probability ``error``."""
    if failed >= tried:
        return 1.0

    def at_most_failed(share: float) -> float:
        # From the likeliest term down, each term follows from the one before; the
        # rest is left out once it can't change the sum.
        term = exp(lgamma(tried + 1) - lgamma(failed + 1) - lgamma(tried - failed + 1) + failed * log(share) + (tried - failed) * log1p(-share))
        total, i = 0.0, failed
        while i >= 0 and term > total * 1e-17:
            total += term
            term *= i * (1 - share) / ((tried - i + 1) * share)
            i -= 1
        return total

    low, high = failed / tried, 1.0
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (middle, high) if at_most_failed(middle) > error else (low, middle)
    return high


def length_group(n_words: Column) -> Column:
    return reduce(lambda group, i: F.when(n_words >= LENGTHS[i], i).otherwise(group), range(1, len(LENGTHS)), F.lit(0))


def choose_cutoffs(rejected: dict[tuple[int, str, float], tuple[int, int]], good: dict[int, int], allowed: float = FALSE_REJECTIONS, error: float = ERROR) -> Cutoffs:
    """Cutoffs by length group and statistic.

    ``rejected`` has how many bad and good documents exceed each candidate and
    ``good`` how many good ones there are.  Step by step, the cutoff that catches
    most further bad documents for its bound is taken, while the sum allows it.
    """
    each = error / (len(LENGTHS) * sum(map(len, CUTOFFS.values())))
    # A share that is seen above the limit can't be proven to lie below it.
    possible = {key: n for key, (_, n) in rejected.items() if good.get(key[0]) and n <= allowed * good[key[0]]}
    bound = {key: most_likely_share(n, good[key[0]], each) for key, n in possible.items()}
    chosen: Cutoffs = {}
    spent = dict.fromkeys(good, 0.0)
    while True:
        best = None
        for (group, name, cutoff), risk in bound.items():
            old = (group, name, chosen[group, name]) if (group, name) in chosen else None
            gain = rejected[group, name, cutoff][0] - (rejected[old][0] if old else 0)
            more = risk - (bound[old] if old else 0.0)
            if gain > 0 and spent[group] + more <= allowed:
                best = max(best or (0.0,), (gain / max(more, 1e-9), group, name, cutoff, more))
        if best is None:
            return chosen
        _, group, name, cutoff, more = best
        chosen[group, name] = cutoff
        spent[group] += more


def learn_cutoffs(documents: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text") -> Cutoffs:
    """Choose cutoffs from all labelled documents; ``quality`` 1 is good."""
    counted = documents.select(F.col(doc_id).alias("doc_id"), statistics(text).alias("counts"))
    counted = counted.join(clear_labels(labels, "quality"), "doc_id")
    values, counts = shares(F.col("counts")), F.col("counts")
    tests = {(name, cutoff): (values[name] > cutoff).cast("int") for name, cutoffs in CUTOFFS.items() for cutoff in cutoffs}
    sums = [F.sum(test * (F.col("label") == label).cast("int")) for label in (0, 1) for test in tests.values()]
    rows = counted.groupBy(length_group(counts["n_words"])).agg(F.sum("label"), *sums).collect()
    rejected = {(row[0], *test): (row[2 + i], row[2 + len(tests) + i]) for row in rows for i, test in enumerate(tests)}
    return choose_cutoffs(rejected, {row[0]: row[1] for row in rows})


def passes(counts: Column, cutoffs: Cutoffs) -> Column:
    """Whether no statistic of a document exceeds its cutoff."""
    values = shares(counts)
    failures = [(length_group(counts["n_words"]) == group) & (values[name] > cutoff) for (group, name), cutoff in sorted(cutoffs.items())]
    return ~reduce(Column.__or__, failures, F.lit(False))


def base_failed(counts: Column) -> Column:
    """Fewer than ten words, or over a fifth of them in repeated windows."""
    return (counts["n_words"] < 10) | (100 * counts["n_repeat_words"] > 20 * counts["n_words"])


def judge(documents: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text") -> tuple[DataFrame, str, str]:
    """Add the statistics and the verdict; returns the frame and both columns' names.

    Texts that are null, empty or very short are not kept.  Rows that repeat are
    judged alike.  Without labels only the base rules reject.
    """
    counts, kept = unused_name(documents, "counts"), unused_name(documents, "kept")
    cutoffs = learn_cutoffs(documents, labels, doc_id, text)
    counted = documents.withColumn(counts, statistics(text))
    return counted.withColumn(kept, ~base_failed(F.col(counts)) & passes(F.col(counts), cutoffs)), counts, kept


def good_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass, with their own columns."""
    judged, counts, kept = judge(documents, labels)
    return judged.filter(F.col(kept)).drop(counts, kept)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its statistics, whether it fails the base rules, and whether it is kept."""
    documents = table(spark, data_dir, "documents").select("doc_id", "text")
    judged, counts, kept = judge(documents, table(spark, data_dir, "labels"))
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judged.select("doc_id", *(F.col(counts)[n].alias(n) for n in names), base_failed(F.col(counts)).alias("base_failed"), F.col(kept).alias("kept"))
