"""Quality cutoffs, the quality rules model and the toxicity grammar on made-up texts."""

import math
import random
from collections import defaultdict

from placestat.llm import quality_model, quality_rules, toxicity
from placestat.llm.labels import held_out

from .helpers import SPACED, documents, random_text

LABELS = "doc_id long, quality int, toxic int"


def test_bound_is_exact():
    assert abs(quality_rules.most_likely_share(0, 100, 0.05) - (1 - 0.05 ** (1 / 100))) < 1e-9
    assert quality_rules.most_likely_share(3, 3, 0.05) == 1.0


def test_clauses_are_weighed_by_their_context():
    score = toxicity.clause_scorer({"moro": 4.0})
    plain, aimed = score("What a moron"), score("You are a moron")
    assert aimed[0] > plain[0] > score("He said: no moron")[0] > 0
    assert score("Nothing bad here.") == [] and score("I will kill you") == [toxicity.THREAT]


def test_insults_of_a_rare_language_are_learnt_and_chance_words_are_not(spark):
    rng = random.Random(2)
    vocabulary = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=7)) for _ in range(8000)]
    rows = []
    for number in range(2000):
        insult = [] if number >= 400 else ["bocazas"] if number < 8 else ["moron"]
        rows.append((" ".join(rng.choices(vocabulary, k=10) + insult), int(number < 400)))
    assert set(toxicity.learn_stems(spark.createDataFrame(rows, "text string, label int"))) == {"boca", "moro"}


def test_models_on_held_out_texts(spark):
    rng = random.Random(1)
    texts, labels = [None, ""], [(0, None, None), (1, 0, 0)]
    for number in range(2, 500):
        words = random_text(rng, 60, 5000).split()
        bad, toxic = number % 4 == 0, number % 5 == 0
        if toxic:
            words[rng.randrange(60)] = "moron"
        texts.append(" ".join(w + "***" * bad for w in words))
        labels.append((number, int(not bad), int(toxic)))
    frame, known = documents(spark, texts, ", counts int", (1,)), spark.createDataFrame(labels, LABELS)
    scored = quality_model.score_quality(frame, quality_model.fit_rules(frame, known))
    model = toxicity.fit_toxicity(frame, known)
    rows = scored.withColumn("toxicity", model.score("text")).filter(held_out("doc_id")).filter("doc_id > 1").collect()
    assert rows and all((r.score >= 0.3) == (r.doc_id % 4 != 0) and (r.toxicity >= 0.5) == (r.doc_id % 5 == 0) for r in rows)


def test_composed_grammar_equals_its_machines_run_one_by_one():
    rng = random.Random(3)
    machines = (toxicity.NEGATION, toxicity.REPORTED_SPEECH, toxicity.AIMED_INSULT, toxicity.AIMED_THREAT)
    grammar = toxicity.compose(*machines)
    for _ in range(200):
        state, alone = next(iter(grammar)), [0] * len(machines)
        for kind in rng.choices(["word", "insult", *toxicity.KINDS], k=12):
            state, factor, added = grammar[state][kind]
            steps = [machine[at].get(kind, (at, 1, 0)) for machine, at in zip(machines, alone, strict=True)]
            alone = [step[0] for step in steps]
            assert state == tuple(alone) and added == sum(step[2] for step in steps)
            assert abs(factor - math.prod(step[1] for step in steps)) < 1e-12


def test_each_clause_of_a_long_text_is_scored_once():
    score = toxicity.clause_scorer({"moro": 4.0})
    assert len(score("you moron, moron! fine. ; moron. " * 1000)) == 2000 and len(score("moron " * 50_000)) == 1


def plain_counts(text):
    words = SPACED.findall(text or "")
    places = defaultdict(list)
    for i in range(len(words) - 4):
        places[tuple(words[i : i + 5])].append(i)
    repeated = {i + k for found in places.values() if len(found) > 1 for i in found for k in range(5)}
    lines = [line for line in (text or "").split("\n") if SPACED.search(line)]
    symbols = sum(c in "#*$%&|<>" for c in text or "")
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_statistics_and_base_rules_equal_plain_python(spark):
    rng = random.Random(4)
    texts = [None, "", " \n\t ", "one", "a b c d e a b c d e", "x x x x x x x", "é # 😀 <b>\nline\nline\n\nline ", "same words " * 3000]
    texts += [random_text(rng, rng.randrange(80), 4) for _ in range(100)] + [random_text(rng, 60)] * 2
    frame = documents(spark, texts, ", counts int, kept int", (1, 2))
    judged, counts, kept = quality_rules.judge(frame, spark.createDataFrame([(0, None, None)], LABELS))
    assert judged.columns[: len(frame.columns)] == frame.columns
    for row in judged.collect():
        want, found = plain_counts(row.text), row[counts]
        assert tuple(found[n] for n in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == want, row.text
        assert row[kept] == (want[0] >= 10 and 100 * want[4] <= 20 * want[0])
    empty = frame.limit(0)
    assert quality_rules.good_documents(empty, spark.createDataFrame([], LABELS)).columns == frame.columns
    assert quality_rules.good_documents(empty, spark.createDataFrame([], LABELS)).isEmpty()
