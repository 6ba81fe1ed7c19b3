"""Scoring text quality with a sparse ensemble of readable rules.

The paths of small decision trees over text statistics become rules, such as
"symbols over 0.03 and distinct words under 0.4".  A logistic model with a lasso
penalty weighs them and drops most.  What is left is a Spark column expression.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placestat.llm.labels import clear_labels, held_out
from placestat.llm.statistics import shares, statistics
from placestat.llm.tables import stored, table, unused_name

#: Labelled documents that a model is fitted on, at most.
TRAINING_ROWS = 20_000
TREES = 12
DEPTH = 3
PENALTY = 0.002
#: Scores from here on count as good.
GOOD = 0.3

#: Statistic, threshold, and whether the value is above it.
Condition = tuple[str, float, bool]


@dataclass(frozen=True)
class RuleModel:
    intercept: float
    rules: tuple[tuple[tuple[Condition, ...], float], ...]

    def score(self, counts: Column) -> Column:
        """Probability of good quality, from the statistics of a text."""
        values = shares(counts)
        total = F.lit(self.intercept)
        for conditions, weight in self.rules:
            total = total + F.when(holds(conditions, values), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def holds(conditions: tuple[Condition, ...], values: dict[str, Column]) -> Column:
    return reduce(Column.__and__, (values[name] > at if above else values[name] <= at for name, at, above in conditions))


def tree_paths(node, names: list[str], path: tuple[Condition, ...] = ()) -> Iterator[tuple[Condition, ...]]:
    """All paths from the root of a fitted tree to its nodes."""
    if path:
        yield path
    if node.subtreeDepth():
        split = node.split()
        name, at = names[split.featureIndex()], split.threshold()
        yield from tree_paths(node.leftChild(), names, (*path, (name, at, False)))
        yield from tree_paths(node.rightChild(), names, (*path, (name, at, True)))


def fit_rules(documents: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", rows: int = TRAINING_ROWS) -> RuleModel:
    """Fit on at most ``rows`` labelled documents that aren't held out.

    With labels of one kind only, or none, the score is the same for all texts.
    """
    known = clear_labels(labels, "quality").filter(~held_out("doc_id"))
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    texts = documents.select(F.col(doc_id).alias("doc_id"), statistics(text).alias("counts"))
    values = shares(F.col("counts"))
    sample = texts.join(known, "doc_id").select(F.col("label").cast("double").alias("label"), *(v.alias(n) for n, v in values.items()))
    sample = stored(sample, "quality-sample")
    seen = {row.label: row["count"] for row in sample.groupBy("label").count().collect()}
    if len(seen) < 2:
        return RuleModel(2.0 if 1.0 in seen else -2.0 if 0.0 in seen else 0.0, ())
    names = list(values)
    features = sample.select("label", *names, array_to_vector(F.array(*names)).alias("features"))
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=7).fit(features)
    paths = sorted({path for tree in forest.trees for path in tree_paths(tree._call_java("rootNode"), names)})
    if not paths:
        return RuleModel(2.0 if seen[1.0] > seen[0.0] else -2.0, ())
    met = F.array(*(holds(path, {n: F.col(n) for n in names}).cast("double") for path in paths))
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=PENALTY, maxIter=60)
    model = lasso.fit(features.select("label", array_to_vector(met).alias("features")))
    weighed = zip(paths, model.coefficients.toArray().tolist(), strict=True)
    return RuleModel(model.intercept, tuple((path, weight) for path, weight in weighed if weight))


def score_quality(documents: DataFrame, model: RuleModel, text: str = "text", result: str = "score") -> DataFrame:
    """Add the column ``result`` (replaced if it exists), from 0 to 1; null texts are scored as empty ones."""
    counts = unused_name(documents, "counts")
    return documents.withColumn(counts, statistics(text)).withColumn(result, model.score(F.col(counts))).drop(counts)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its quality score, and whether its label could be learnt from."""
    documents = table(spark, data_dir, "documents").select("doc_id", "text")
    scored = score_quality(documents, fit_rules(documents, table(spark, data_dir, "labels")))
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))
