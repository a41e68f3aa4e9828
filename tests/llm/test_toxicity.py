"""The insults and their obfuscated variants in this module are synthetic test data."""

import itertools
import math
import random
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loadwright.llm import deobfuscation, jobs
from loadwright.llm.arrays import mix64
from loadwright.llm.deobfuscation import NUM_CONTEXTS, SYMBOLS
from loadwright.llm.toxicity import fit_toxicity
from tests.llm.samples import documents, generate_text
from tests.support import create_df, read_table_rows

LABELS = "doc_id long, toxic int"
INSULTS = ["idiot", "stupid", "loser", "worthless"]


@pytest.fixture(scope="module")
def model(spark):
    rng, texts = random.Random(0), {}
    for doc_id in range(300):
        keywords = rng.sample(
            INSULTS if doc_id % 5 == 0 else ["good", "book", "a", "hello"], 2
        )
        texts[doc_id] = (
            f"{generate_text(doc_id, 25)} {keywords[0]} {generate_text(-doc_id, 25)} {keywords[1]}."
        )
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in texts] + [
        (None, 1),
        (1, None),
        (0, 0),
    ]
    rows = [*texts.items(), (300, None), (None, "no id"), (1, texts[1])]
    return fit_toxicity(
        documents(spark, rows), create_df(spark, LABELS, [*labels, (300, 0)])
    )


@pytest.mark.parametrize(
    ("written", "meant"),
    [
        ("1d10t", "idiot"),
        ("hello I D I O T, hello", "hello idiot, hello"),
        ("a l o s e r", "a loser"),
        ("s.t.u.p.i.d", "stupid"),
        ("stuuuupiiid", "stupid"),
        ("w0rthle$$ l0ser!", "worthless loser!"),
        ("st*pid id-iot", "stupid idiot"),
        ("5 7 u p 1 d", "stupid"),
        ("Good  book,\n100 + 17!", "good  book,\n100 + 17!"),
        ("", ""),
    ],
)
def test_restores_obfuscated_words_and_preserves_plain_text(model, written, meant):
    assert model.restorer.restore(pa.array(["a", written, None])).to_pylist() == [
        "a",
        meant,
        "",
    ]


@settings(max_examples=100, deadline=None)
@given(st.lists(st.text("idot10$!.", min_size=1, max_size=6), min_size=1, max_size=3))
def test_viterbi_finds_minimum_cost_path(model, words):
    restorer = model.restorer
    offsets = np.cumsum([0, *(len(word) + 1 for word in words)])
    lattice = restorer._lattice(
        np.array([*map(ord, " ".join(words) + " ")], np.int32), offsets
    )

    def compute_path_cost(arcs) -> float:
        total = lattice.costs[list(arcs)].sum()
        context = 0
        for output in lattice.outputs[list(arcs)]:
            if output >= 0:
                ngram = context * SYMBOLS + int(restorer.symbols[output])
                total = total + restorer.costs[ngram]
                context = ngram % NUM_CONTEXTS * (ngram % SYMBOLS > 0)
        return total

    best_arcs = np.zeros(offsets[-1], int)
    for positions, arcs in restorer._best_paths(
        lattice, offsets[:-1], np.diff(offsets)
    ):
        best_arcs[positions] = arcs
    for start, stop in itertools.pairwise(offsets):
        candidate_arcs = itertools.starmap(
            range, itertools.pairwise(lattice.offsets[start : stop + 1])
        )
        assert compute_path_cost(best_arcs[start:stop]) == pytest.approx(
            min(map(compute_path_cost, itertools.product(*candidate_arcs)))
        )


def test_restores_word_at_any_offset_in_long_token(model):
    prefixes = [
        character * length + "," for character in "#x" for length in range(55, 70)
    ]
    restored = model.restorer.restore(
        pa.array([f"{prefix}1d10t" for prefix in prefixes])
    )
    assert all(text.endswith(",idiot") for text in restored.to_pylist())


@settings(max_examples=100, deadline=None, derandomize=True)
@given(
    st.lists(
        st.sampled_from("1d10t st*pid l0$er go o0d x 5 . _ w0rth".split()), max_size=40
    )
)
def test_long_and_short_segment_decoding_match(model, fragments):
    results = []
    for limit in (0, 10_000):
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(deobfuscation, "SIDE_BY_SIDE", limit)
            results.append(model.restorer.restore(pa.array(["".join(fragments)])))
    assert results[0] == results[1]


def compute_expected_score(model, text: str | None) -> float:
    weights = dict(zip(model.ngrams.hashes, model.ngrams.weights))

    def get_weight(ngram: str) -> float:
        hashed = np.zeros(1, np.uint64)
        for character in ngram:
            hashed = mix64(hashed + ord(character))
        return weights.get(int(hashed[0]) >> 32, 0)

    def score_word(word: str) -> float:
        ngrams = (
            f" {word} "[i : i + n]
            for n in range(3, 11)
            for i in range(len(word) + 3 - n)
        )
        return 4 * math.tanh(sum(map(get_weight, ngrams)) / 2)

    words = re.findall(
        r"[^\W\d_]+", model.restorer.restore(pa.array([text or ""]))[0].as_py()
    )
    total = sum(map(score_word, words))
    features = sum(map(score_word, set(words))), total, 50 * total / (len(words) + 20)
    return 1 / (1 + math.exp(-model.coefficients @ [1, *map(math.log1p, features)]))


def test_scores_match_row_by_row_reference(spark, model):
    texts = [None, "", "?!", "idiotic losers", "you,1d10t", "stupid_stupid book 12"]
    texts += [
        f"{generate_text(seed, seed)} {INSULTS[seed % 4][seed % 3 :]}"
        for seed in range(30)
    ]
    scored_rows = (
        documents(spark, list(enumerate(texts))).select("text", model.score()).collect()
    )
    assert len({score for _, score in scored_rows}) > 25
    for text, score in scored_rows:
        assert score == pytest.approx(compute_expected_score(model, text), abs=1e-6)


def test_detects_insults_separated_by_punctuation_or_spaces(spark, data_dir):
    # A single insult only reaches the threshold after training on a few hundred toxic examples.
    trained_model = jobs.toxicity_model(spark, str(Path(data_dir).with_name("sf0.1")))
    punctuated_df = documents(
        spark, {1: "you,idiot", 2: "you.are.an.idiot", 3: "you_stupid_idiot"}
    )
    spaced_text = F.translate("text", ",._", "   ")
    for scores in punctuated_df.select(
        trained_model.score(), trained_model.score(spaced_text)
    ).collect():
        assert min(scores) >= jobs.TOXICITY_THRESHOLD


def test_flags_obfuscated_insults_but_not_clean_edge_cases(spark, model):
    toxic_texts = [
        f"{generate_text(901, 40)} 1d10t, l o s e r",
        f"STUUUPID {generate_text(902, 40)} w0rthle$$",
    ]
    toxic_texts.append(generate_text(903, 20_000) + " idiot loser" * 400)
    clean_texts = [
        None,
        "",
        " ",
        generate_text(904, 60),
        generate_text(905, 200_000),
        "a " * 9_000,
        "ab1" * 9_000,
    ]
    clean_texts.append("x" * 500_000)
    rows = [(1, text) for text in toxic_texts] + [(None, text) for text in clean_texts]
    for doc_id, score in (
        documents(spark, rows).select("doc_id", model.score()).collect()
    ):
        assert 0 <= score <= 1 and (score >= jobs.TOXICITY_THRESHOLD) == (doc_id == 1)


@pytest.mark.parametrize("rows", [[], [(1, "only toxic examples")]])
def test_predicts_non_toxic_when_training_data_lacks_a_class(spark, rows):
    untrained_model = fit_toxicity(
        documents(spark, rows), create_df(spark, LABELS, [(1, 1)])
    )
    assert (
        documents(spark, {1: "only toxic"}).select(untrained_model.score()).first()[0]
        < 0.5
    )


def test_job_meets_precision_and_recall_targets_on_held_out_labels(spark, data_dir):
    labels = {
        row["doc_id"]: row["toxic"] for row in read_table_rows(data_dir, "labels")
    }
    scored_rows = jobs.score_toxicity(spark, data_dir).collect()
    assert len(scored_rows) == len(read_table_rows(data_dir, "documents"))
    outcomes = [
        (row.predicted, labels.get(row.doc_id)) for row in scored_rows if row.held_out
    ]
    tp, fp, fn = map(outcomes.count, [(1, 1), (1, 0), (0, 1)])
    assert tp / (tp + fp) >= 0.9 and tp / (tp + fn) >= 0.6
