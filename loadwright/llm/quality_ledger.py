"""Rule-based quality filtering that reads each text only once.

A ledger stores each document's metrics and a bitmask of the rules it fails. A policy is a
versioned subset of the rules, also represented as a bitmask. Applying or comparing policies,
running ablations and adding rules only require the ledger, which is much smaller than the corpus.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwright.functions.identifiers import text_literal
from loadwright.functions.scalars import all_matching_names
from loadwright.llm.chunks import Batches, iter_chunks, map_partitions
from loadwright.llm.frames import TEXT_HASH, temp_column_name, with_identity
from loadwright.llm.text_measures import TEXT_METRICS, compute_text_metrics
from loadwright.operators.columns import empty_dataframe
from loadwright.operators.joins import balanced_join
from loadwright.storage.records import RecordLog
from loadwright.storage.warehouse import Warehouse

# Failure conditions, as SQL predicates over the text metrics. All rules are language-agnostic.
# Most thresholds come from Rae et al., "Scaling language models", 2021, appendix A.
RULES = {
    "too_short": "n_words < 50",
    "repetitive": "100 * n_repeat_words > 50 * n_words",
    "too_long": "n_words > 100000",
    "odd_word_length": "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words",
    "many_symbols": "100 * n_symbols > 10 * n_words",
    "few_letters": "100 * n_letter_words < 80 * n_words",
    "duplicate_lines": "100 * n_dup_lines > 30 * n_lines",
    "bullet_list": "100 * n_bullet_lines > 90 * n_lines",
    "teasers": "100 * n_ellipsis_lines > 30 * n_lines",
    "shouting": "100 * n_capital_words > 50 * n_words",
    "one_word_dominates": "100 * n_top_word > 30 * n_words",
    "garbled": "100 * n_garbled_words > 5 * n_words",
}

_METRICS_SCHEMA = ", ".join(
    f"{name} long" for name in ("doc_id", "text_hash", *TEXT_METRICS)
)


@dataclass(frozen=True)
class Policy:
    """The rules that a document must pass to be kept. Each version is immutable."""

    version: int
    rules: tuple[str, ...]


MINIMAL_POLICY = Policy(1, ("too_short", "repetitive"))
PROSE_POLICY = Policy(2, tuple(name for name in RULES if name != "too_long"))


class QualityLedger:
    """Quality results stored in the warehouse table `name`, with rule and policy definitions.

    If `rules` is omitted, an existing ledger uses its stored rules and a new one uses `RULES`.
    """

    def __init__(
        self, warehouse: Warehouse, name: str, rules: Mapping[str, str] | None = None
    ):
        self.entries = warehouse.load_table(name)
        self._definitions = RecordLog(
            warehouse.spark, warehouse.path(f"{name}.definitions")
        )
        if rules is not None or self._definitions.latest("rules") is None:
            self._define("rules", self._checked(RULES if rules is None else rules))

    @property
    def rules(self) -> dict[str, str]:
        """Mapping of rule name to SQL failure predicate, in bit order."""
        return dict(self._definitions.latest("rules")["definition"])

    def record(self, docs: DataFrame, load_id: str) -> None:
        """Store `doc_id`, `text_hash`, all `TEXT_METRICS` and the `failed` bitmask per document.

        Recording a load again overwrites it. Every row gets an entry, including duplicates and
        null IDs, and no shuffle is needed. All metrics are zero for null or empty text. Other
        columns are ignored. Each text is processed in full by a single task and needs about 20
        times its size in memory.
        """

        def compute_partition_metrics(batches: Batches) -> Iterator[tuple]:
            for chunk in iter_chunks(batches, "text"):
                metrics = compute_text_metrics(chunk["text"])
                yield chunk["doc_id"], chunk["text_hash"], *(
                    metrics[name] for name in TEXT_METRICS
                )

        texts = docs.selectExpr(
            "bigint(doc_id) doc_id", TEXT_HASH, "make_valid_utf8(text) text"
        )
        metrics = map_partitions(texts, compute_partition_metrics, _METRICS_SCHEMA)
        self.entries.put(
            metrics.withColumn("failed", F.expr(_failure_bitmask_sql(self.rules))),
            load_id,
        )

    def adopt(self, rules: Mapping[str, str]) -> None:
        """Assign the next free bits to new rules and backfill them from the stored metrics.

        No text is read. Existing bits and policies are unchanged, so changing a threshold requires
        a new rule name. The rules take effect only after every load is backfilled, so an
        interrupted call can safely be retried or abandoned.
        """
        existing = self.rules
        if conflicts := [
            name for name, sql in rules.items() if existing.get(name, sql) != sql
        ]:
            raise ValueError(f"this ledger already defines {conflicts} otherwise")
        if (merged := existing | dict(rules)) == existing:
            return
        definition = self._checked(merged)
        failed_sql = f"failed & {2 ** len(existing) - 1}L | {_failure_bitmask_sql(merged, skip=len(existing))}"
        for load_id in self.entries.loads:
            entries = self.entries.read(load_id.__eq__)
            self.entries.put(entries.withColumn("failed", F.expr(failed_sql)), load_id)
        self._definitions.append("rules", {"definition": definition})

    def mask(self, policy: Policy) -> int:
        """Return the policy's rule bitmask, permanently registering its version on first use."""
        bits = self._bits
        if unknown_rules := set(policy.rules) - set(bits):
            raise ValueError(f"the ledger has no rules {sorted(unknown_rules)}")
        self._define(f"policy {policy.version}", sorted(set(policy.rules)))
        return sum(bits[rule] for rule in set(policy.rules))

    def policy(self, version: int) -> Policy:
        """Load a previously applied policy so that its results can be reproduced."""
        if (stored := self._definitions.latest(f"policy {version}")) is None:
            raise LookupError(f"policy {version} was never applied to this ledger")
        return Policy(version, tuple(stored["definition"]))

    def verdicts(self, policy: Policy) -> DataFrame:
        """Return all entries with a `kept` flag and the policy rules they fail as `reasons`."""
        mask = self.mask(policy)
        predicates = {
            rule: f"failed & {bit}L != 0"
            for rule, bit in self._bits.items()
            if bit & mask
        }
        columns = {
            "kept": F.expr(f"failed & {mask}L = 0"),
            "reasons": all_matching_names(predicates),
        }
        return self.entries.read().withColumns(columns)

    def kept_documents(self, docs: DataFrame, policy: Policy) -> DataFrame:
        """Return the rows of `docs` that pass the policy, unchanged.

        Joins against the ledger instead of recomputing metrics. Rows with a null or shared ID are
        distinguished by their text, and duplicate rows are preserved. The job fails if a document
        was never recorded or has changed since.
        """
        join_key = temp_column_name()
        kept_col = temp_column_name()
        results = self.verdicts(policy).selectExpr("struct(doc_id, text_hash)", "kept")
        results = results.toDF(join_key, kept_col).distinct()
        joined = balanced_join(
            with_identity(docs, join_key), results, [join_key], "left"
        )
        error_sql = "'the ledger has no entry for document ' || nvl(string(doc_id), 'without an id')"
        return joined.filter(f"nvl({kept_col}, raise_error({error_sql}))").drop(
            join_key, kept_col
        )

    def ablations(self, policy: Policy) -> DataFrame:
        """Return each `rule` with its `enforced` flag, `failing_docs` count and marginal impact.

        `decided_docs` and `decided_words` count what the policy would gain by removing the rule
        or, if it is not enforced, lose by adding it.
        """
        mask, rule_structs = self.mask(policy), []
        for rule, bit in self._bits.items():
            fails_only_rule = f"failed & {mask | bit}L = {bit}L"
            rule_structs.append(
                f"""struct({text_literal(rule)} AS rule, {bool(mask & bit)} AS enforced,
                nvl(sum(docs) FILTER (WHERE failed & {bit}L != 0), 0) AS failing_docs,
                nvl(sum(docs) FILTER (WHERE {fails_only_rule}), 0) AS decided_docs,
                nvl(sum(words) FILTER (WHERE {fails_only_rule}), 0) AS decided_words)"""
            )
        totals = self._patterns().selectExpr(
            f"array({', '.join(rule_structs)}) AS rules"
        )
        return totals.selectExpr("inline(rules)")

    def compare(self, before: Policy, after: Policy) -> DataFrame:
        """Count `docs` and `words` for each combination of `kept_before` and `kept_after`."""
        return (
            self._patterns()
            .groupBy(
                F.expr(f"failed & {self.mask(before)}L = 0 AS kept_before"),
                F.expr(f"failed & {self.mask(after)}L = 0 AS kept_after"),
            )
            .agg(F.sum("docs").alias("docs"), F.sum("words").alias("words"))
        )

    @property
    def _bits(self) -> dict[str, int]:
        return {rule: 1 << index for index, rule in enumerate(self.rules)}

    def _checked(self, rules: Mapping[str, str]) -> list:
        """Validate and serialize rules. Definitions are permanent, so reject invalid SQL early."""
        if not 0 < len(rules) < 64:
            raise ValueError("a ledger takes 1 to 63 rules")
        empty_dataframe(self.entries.spark, _METRICS_SCHEMA).selectExpr(
            _failure_bitmask_sql(rules)
        )
        return [list(rule) for rule in rules.items()]

    def _patterns(self) -> DataFrame:
        aggregates = F.count("*").alias("docs"), F.sum("n_words").alias("words")
        return self.entries.read().groupBy("failed").agg(*aggregates)

    def _define(self, label: str, definition: list) -> None:
        stored = self._definitions.latest(label)
        if stored is None:
            self._definitions.append(label, {"definition": definition})
        elif stored["definition"] != definition:
            raise ValueError(
                f"this ledger already defines {label} as {stored['definition']}"
            )


def _failure_bitmask_sql(rules: Mapping[str, str], skip: int = 0) -> str:
    """Build the SQL expression for the bitmask of failed rules, omitting the first `skip` rules."""
    bit_exprs = [
        f"if({sql}, {1 << index}L, 0L)" for index, sql in enumerate(rules.values())
    ]
    return " | ".join(bit_exprs[skip:])
