"""Scoring abusive text with a weighted grammar of clauses.

Insults are word stems with weights, learnt from labelled documents.  Whether an
insult counts depends on its clause: small finite-state transducers for negation,
reported speech, target and threat are composed into one machine that runs over
the clause and scales each match.  A logistic model turns a document's clause
scores into a probability.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import product
from math import log, log1p

import ahocorasick
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placestat.llm.labels import clear_labels, held_out
from placestat.llm.tables import stored, table
from placestat.llm.words import text_function

#: Labelled documents that a model is fitted on, at most.
TRAINING_ROWS = 10_000
#: Letters in a stem.
STEM = (4, 8)
#: A stem is in so many abusive documents at least, and so many times more often than in others.
LEAST_DOCUMENTS, LEAST_RATIO = 3, 20.0
#: So many stems at most are expected to be learnt by chance.
CHANCE_STEMS = 1.0
#: Weight of a threat that names its target.
THREAT = 3.0
#: Scores from here on count as toxic.
TOXIC = 0.5

#: Words that steer the grammar, in English, German, French and Spanish.
KINDS = {
    "negation": "not no never isn't aren't nicht kein keine nie pas jamais nunca jamás",
    "report": "said says wrote quoted called sagte schrieb nannte dit écrit dijo escribió llamó",
    "target": "you your he she they him her them du dich sie ihn tu toi vous ils él ella ellos usted",
    "threat": "kill hurt shoot stab töten erschießen tuer frapper matar golpear",
}

#: By state and kind of word: next state, factor for what the word scores, added score.
Machine = dict[int, dict[str, tuple[int, float, float]]]
NEGATION: Machine = {
    0: {"negation": (1, 1, 0)},
    1: {"negation": (1, 1, 0), "word": (2, 1, 0), "insult": (0, 0.3, 0), "threat": (0, 0.3, 0)},
    2: {"negation": (1, 1, 0), "word": (0, 1, 0), "insult": (0, 0.3, 0), "threat": (0, 0.3, 0)},
}
REPORTED_SPEECH: Machine = {0: {"report": (1, 1, 0)}, 1: {kind: (1, 0.5, 0) for kind in ("insult", "target")}}
AIMED_INSULT: Machine = {0: {"target": (1, 1, 0)}, 1: {"insult": (1, 1.5, 0)}}
AIMED_THREAT: Machine = {0: {"threat": (1, 1, 0)}, 1: {"target": (0, 1, THREAT), "negation": (0, 1, 0)}}


def compose(*machines: Machine) -> dict[tuple[int, ...], dict[str, tuple[tuple[int, ...], float, float]]]:
    """One machine that runs all of them at once; factors multiply, scores add."""
    out = {}
    for states in product(*machines):
        out[states] = {}
        for kind in ("word", "insult", *KINDS):
            steps = [machine[state].get(kind, (state, 1, 0)) for machine, state in zip(machines, states, strict=True)]
            factor = 1.0
            for step in steps:
                factor *= step[1]
            out[states][kind] = tuple(s[0] for s in steps), factor, sum(s[2] for s in steps)
    return out


CLAUSE = re.compile(r"[^.!?;\n]+")
WORD = re.compile(r"[^\W\d_](?:[^\W_]|')*")


def clause_scorer(stems: dict[str, float]):
    """Function of a text: the scores of its clauses that have a match."""
    grammar = compose(NEGATION, REPORTED_SPEECH, AIMED_INSULT, AIMED_THREAT)
    start = next(iter(grammar))
    kinds = {word: kind for kind, words in KINDS.items() for word in words.split()}
    matcher = ahocorasick.Automaton()
    for stem in (*stems, *KINDS["threat"].split()):
        matcher.add_word(stem, stem)
    matcher.make_automaton()

    def insult(word: str) -> float:
        return max((stems.get(word[:size], 0.0) for size in range(STEM[0], STEM[1] + 1)), default=0.0)

    def score(clause: str) -> float:
        state, total = start, 0.0
        for word in WORD.findall(clause):
            weight = insult(word)
            state, factor, added = grammar[state]["insult" if weight else kinds.get(word, "word")]
            total += factor * (weight + added)
        return total

    def scores(text: str) -> list[float]:
        text, out, done = text.lower(), [], 0
        for at, _ in matcher.iter(text):
            if at >= done:
                begin = max(done, *(text.rfind(mark, done, at) + 1 for mark in ".!?;\n"))
                clause = CLAUSE.match(text, begin)
                done = clause.end()
                out.append(score(clause.group()))
        return [s for s in out if s > 0]

    return scores


def clause_scores(text: str, stems: dict[str, float]) -> Column:
    """Sum and maximum of a text's clause scores, on a logarithmic scale."""

    def run(texts: pa.Array) -> pa.Array:
        scores = clause_scorer(stems)
        found = [scores(t) if t else [] for t in texts.to_pylist()]
        return pa.array([[log1p(sum(s)), log1p(max(s, default=0.0))] for s in found], pa.list_(pa.float64()))

    return text_function(run, "array<double>", 16 << 20)(F.col(text))


def learn_stems(sample: DataFrame) -> dict[str, float]:
    """Stems that abusive documents have far more often than others, with log ratios.

    ``sample`` has ``text`` and ``label``.  Stems that begin with another are left out.
    How many documents a stem needs follows from the odds that chance alone puts them
    all among the abusive ones (Chernoff's bound), not from their share, so that
    insults of a language with few documents are learnt too.
    """
    sizes = {row.label: row["count"] for row in sample.groupBy("label").count().collect()}
    toxic, other = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic:
        return {}
    words = F.explode(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}']+")))
    stems = F.array(*(F.substring("word", 1, n) for n in range(STEM[0], STEM[1] + 1)))
    found = sample.select("text", "label", words.alias("word")).filter(F.length("word") >= STEM[0])
    found = found.select(F.xxhash64("text").alias("t"), "label", F.explode(F.array_distinct(stems)).alias("stem")).distinct()
    found = stored(found.groupBy("stem").agg(F.sum("label").alias("toxic"), F.count("*").alias("all")), "toxicity-stems")
    clean = F.col("all") - F.col("toxic")
    ratio = (F.col("toxic") + 0.5) / (toxic + 1) / ((clean + 0.5) / (other + 1))
    surprise = F.col("toxic") * F.log(F.col("toxic") / F.col("all") * ((toxic + other) / toxic))
    surprise += F.when(clean > 0, clean * F.log(clean / F.col("all") * ((toxic + other) / max(other, 1)))).otherwise(0.0)
    enough = log(max(found.count(), 1) / CHANCE_STEMS)
    found = found.filter((F.col("toxic") >= LEAST_DOCUMENTS) & (ratio >= LEAST_RATIO) & (surprise >= enough))
    out: dict[str, float] = {}
    for stem, weight in sorted((row.stem, log(row.r)) for row in found.select("stem", ratio.alias("r")).collect()):
        if not any(stem[:n] in out for n in range(STEM[0], len(stem))):
            out[stem] = weight
    return out


@dataclass(frozen=True)
class ToxicityModel:
    stems: dict[str, float]
    intercept: float
    weights: tuple[float, float]

    def score(self, text: str) -> Column:
        """Probability that a text is abusive; a null text is as an empty one."""
        found = clause_scores(text, self.stems)
        total = F.aggregate(F.zip_with(found, F.array(*map(F.lit, self.weights)), lambda a, b: a * b), F.lit(self.intercept), lambda a, b: a + b)
        return 1 / (1 + F.exp(-total))


def fit_toxicity(documents: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Fit on at most ``rows`` different labelled texts that aren't held out.

    With labels of one kind only, or none, the score is the same for all texts.
    """
    known = clear_labels(labels, "toxic").filter(~held_out("doc_id"))
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    sample = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).join(known, "doc_id")
    sample = stored(sample.filter("text is not null").groupBy("text").agg(F.max("label").alias("label")), "toxicity-sample")
    stems = learn_stems(sample)
    if not stems or not sample.filter("label = 0").take(1):
        return ToxicityModel({}, -3.0, (0.0, 0.0))
    features = sample.select(F.col("label").cast("double").alias("label"), array_to_vector(clause_scores("text", stems)).alias("features"))
    fitted = LogisticRegression(regParam=0.001, maxIter=50).fit(stored(features, "toxicity-features"))
    return ToxicityModel(stems, fitted.intercept, tuple(fitted.coefficients.toArray().tolist()))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its toxicity score, and whether its label could be learnt from."""
    documents = table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_toxicity(documents, table(spark, data_dir, "labels"))
    scored = documents.select("doc_id", held_out("doc_id").alias("held_out"), model.score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC).cast("int"))
