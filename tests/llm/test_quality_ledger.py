"""The low-quality texts in this module are synthetic test data."""

import random

import pytest
from pyspark.errors import AnalysisException

from loadwright.llm import jobs
from loadwright.llm.quality_ledger import (
    MINIMAL_POLICY,
    PROSE_POLICY,
    RULES,
    Policy,
    QualityLedger,
)
from loadwright.plain_sql import load_statement
from loadwright.storage.warehouse import Warehouse
from tests.llm.samples import documents, generate_text
from tests.support import (
    assert_matches_sql,
    assert_rows,
    get_physical_plan,
    read_table_rows,
    write_tables,
)

LINES = [generate_text(seed, 12) for seed in range(10)]
FAILING_TEXTS = {
    "too_short": generate_text(1, 49),
    "repetitive": f"{generate_text(1, 30)} " * 2,
    "too_long": " ".join(f"w{i}" for i in range(100_001)),
    "odd_word_length": generate_text(1, 60).replace(" ", "abcdefghij "),
    "many_symbols": generate_text(1, 60).replace(" ", "# "),
    "few_letters": " ".join([generate_text(1, 40), *map(str, range(1_000, 1_020))]),
    "duplicate_lines": "\nMore\n".join(LINES),
    "bullet_list": "\n".join(f" • {line}" for line in LINES),
    "teasers": "…\r\n".join(LINES),
    "shouting": generate_text(1, 60).upper(),
    "one_word_dominates": " buy ".join(f"w{i}" for i in range(10, 60)),
    "garbled": generate_text(1, 60).replace("a", "�"),
}


@pytest.fixture(scope="module")
def warehouse(spark):
    return Warehouse(spark)


@pytest.fixture(scope="module")
def ledger(spark, warehouse):
    ledger = QualityLedger(warehouse, "quality")
    ledger.record(documents(spark, [(99, "replaced by the retry")]), "junk")
    ledger.record(documents(spark, list(enumerate(FAILING_TEXTS.values()))), "junk")
    edge_cases = [
        (50, generate_text(5, 80)),
        (50, generate_text(5, 80)),
        (None, generate_text(6, 70)),
        (51, None),
        (52, "$ %"),
    ]
    ledger.record(
        documents(spark, edge_cases).selectExpr("*", "'x' AS failed"), "others"
    )
    ledger.record(documents(spark, []), "nothing")
    return ledger


def test_each_rule_sets_distinct_bit_and_edge_cases_are_recorded(ledger):
    verdicts_df = ledger.verdicts(Policy(3, tuple(RULES)))
    symbol_only_reasons = [
        "too_short",
        "odd_word_length",
        "many_symbols",
        "few_letters",
        "one_word_dominates",
    ]
    assert_rows(
        verdicts_df.select("doc_id", "kept", "reasons"),
        [(doc_id, False, [rule]) for doc_id, rule in enumerate(FAILING_TEXTS)]
        + [(50, True, []), (50, True, []), (None, True, [])]
        + [(51, False, ["too_short"]), (52, False, symbol_only_reasons)],
    )
    assert not any(
        operator in get_physical_plan(verdicts_df) for operator in ("Arrow", "Exchange")
    )


@pytest.mark.parametrize("policy", [MINIMAL_POLICY, PROSE_POLICY])
def test_ablations_match_reevaluation_with_one_rule_toggled(ledger, policy):
    entries = ledger.verdicts(Policy(3, tuple(RULES))).collect()
    expected = []
    for rule in RULES:
        enforced, toggled = set(policy.rules), set(policy.rules) ^ {rule}
        word_counts = [
            entry.n_words
            for entry in entries
            if enforced.isdisjoint(entry.reasons) != toggled.isdisjoint(entry.reasons)
        ]
        failing_count = sum(rule in entry.reasons for entry in entries)
        expected.append(
            (rule, rule in enforced, failing_count, len(word_counts), sum(word_counts))
        )
    assert_rows(ledger.ablations(policy), expected)


def test_compare_counts_verdict_changes_between_policies(ledger):
    changes_df = ledger.compare(MINIMAL_POLICY, PROSE_POLICY).drop("words")
    assert_rows(changes_df, [(True, True, 4), (True, False, 9), (False, False, 4)])


def test_policy_versions_and_rule_bits_are_immutable(ledger, warehouse):
    mask = ledger.mask(MINIMAL_POLICY)
    reopened = QualityLedger(warehouse, "quality")
    assert reopened.mask(reopened.policy(1)) == mask
    with pytest.raises(ValueError, match="already defines policy 1"):
        reopened.verdicts(Policy(1, ("shouting",)))
    with pytest.raises(ValueError, match="no rules"):
        reopened.verdicts(Policy(9, ("unheard_of",)))
    with pytest.raises(LookupError):
        reopened.policy(9)
    with pytest.raises(ValueError, match="already defines rules"):
        QualityLedger(warehouse, "quality", dict(reversed(RULES.items())))


def test_backfilled_rules_match_ledger_created_with_all_rules(spark):
    docs_df = documents(spark, list(enumerate(FAILING_TEXTS.values())))
    warehouse = Warehouse(spark)
    full_ledger = QualityLedger(warehouse, "complete")
    full_ledger.record(docs_df, "all")
    incremental_ledger = QualityLedger(
        warehouse, "growing", {rule: RULES[rule] for rule in MINIMAL_POLICY.rules}
    )
    for remainder in (0, 1):
        incremental_ledger.record(
            docs_df.filter(f"doc_id % 3 = {remainder}"), str(remainder)
        )
    original_verdicts = (
        incremental_ledger.verdicts(MINIMAL_POLICY).select("doc_id", "kept").collect()
    )

    QualityLedger(warehouse, "growing").adopt(RULES)
    assert_rows(
        incremental_ledger.verdicts(incremental_ledger.policy(1)).select(
            "doc_id", "kept"
        ),
        original_verdicts,
    )
    incremental_ledger.record(docs_df.filter("doc_id % 3 = 2"), "2")
    assert_rows(
        incremental_ledger.verdicts(PROSE_POLICY), full_ledger.verdicts(PROSE_POLICY)
    )

    folders = incremental_ledger.entries.folders
    incremental_ledger.adopt(RULES)
    with pytest.raises(ValueError, match="otherwise"):
        incremental_ledger.adopt({"too_short": "n_words < 20"})
    with pytest.raises(AnalysisException):
        incremental_ledger.adopt({"unmeasured": "n_pictures > 3"})
    assert (
        incremental_ledger.rules == RULES
        and incremental_ledger.entries.folders == folders
    )


def test_failed_rule_backfill_leaves_no_stale_bits(spark, monkeypatch):
    ledger = QualityLedger(Warehouse(spark), "quality", {"empty": "n_words = 0"})
    ledger.record(documents(spark, {1: "one", 2: "two words"}), "all")
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(ledger._definitions, "append", None)
        ledger.adopt({"single": "n_words = 1"})
    assert list(ledger.rules) == ["empty"]
    ledger.adopt({"double": "n_words = 2"})
    verdicts_df = ledger.verdicts(Policy(1, ("empty", "double")))
    assert_rows(verdicts_df.select("doc_id", "reasons"), [(1, []), (2, ["double"])])


def test_job_matches_sql_and_agrees_with_labels(spark, data_dir):
    result_df = jobs.judge_quality(spark, data_dir)
    assert_matches_sql(
        result_df.drop("kept", "reasons"), data_dir, load_statement("llm.text_measures")
    )
    labels = {
        row["doc_id"]: row["quality"] for row in read_table_rows(data_dir, "labels")
    }
    rows = result_df.collect()
    assert not any(row.kept for row in rows if row.base_failed)
    labelled_rows = [row for row in rows if row.doc_id in labels and row.n_words >= 50]
    label_matches = [row.kept == labels[row.doc_id] for row in labelled_rows]
    assert sum(label_matches) > 0.9 * len(label_matches)


@pytest.mark.parametrize("count", [400, 0])
def test_job_matches_sql_on_repetitive_texts(spark, data_dir, tmp_path, count):
    rng = random.Random(2)
    fragments = [
        "a",
        "a ",
        "b ",
        "A ",
        "é😀 ",
        "\n",
        "\n",
        "\r\n",
        "\t",
        "\x0b",
        "\x1c",
        "\xa0",
        "<#",
    ]
    texts = ("".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(count))
    rows = [{"doc_id": i % 300, "text": text or None} for i, text in enumerate(texts)]
    input_dir = write_tables(tmp_path, data_dir, documents=rows)
    metrics_df = jobs.judge_quality(spark, input_dir).drop("kept", "reasons")
    assert_matches_sql(metrics_df, input_dir, load_statement("llm.text_measures"))
    ablations_df = jobs.ablate_quality_rules(spark, input_dir).filter(
        "rule = 'too_short'"
    )
    assert_rows(ablations_df.select("failing_docs"), [(count,)])
