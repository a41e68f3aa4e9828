"""Apply a late-arriving load to an SCD Type 2 history after later loads have been merged.

The history alone does not record what later loads confirmed: if they repeated the old values, a
late change is valid only until the next such load. Members that a late load contradicts are
therefore rebuilt from their opening rows and all their *observations*, the rows that loads
delivered. This takes a fixed number of joins regardless of the number of loads, and arrays hold at
most one element per load.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwright.functions.identifiers import quoted
from loadwright.operators.columns import union_all
from loadwright.operators.dimensions import DimensionSpec
from loadwright.operators.upserts import join_changes_to_target

# The date for which a version's surrogate key was assigned; null on opening rows.
KEYED_ON = "keyed_on"

# True if a published version was definitely current, with its present values, when `_seen` was
# loaded. It may have been overwritten on its start date, and an expired opening row may never have
# been current.
IS_DEFINITELY_CURRENT = f"""start_date < date(_seen.loaded_at)
    AND (current_flag = 1 OR {KEYED_ON} IS NOT NULL AND end_date >= date(_seen.loaded_at))"""


def contradicted_members(
    versions_df: DataFrame,
    observations_df: DataFrame,
    spec: DimensionSpec,
    is_effective: str,
) -> DataFrame:
    """Return business keys with an observation that matches no version effective at its load time.

    Most rows of a full extract only repeat the history and cannot change it. `is_effective` is a
    SQL predicate over a version's columns and the observation `_seen`; it must not be true when in
    doubt. The join uses only the business key, so identically bucketed inputs need no shuffle.
    """
    key = quoted(spec.business_key)
    is_match = (
        f"_known AND ({is_effective}) AND {spec.state()} = {spec.state('_seen.')}"
    )
    joined_df = join_changes_to_target(
        versions_df, observations_df, [spec.business_key], "_seen"
    )
    flagged_df = joined_df.groupBy(key, "_seen").agg(
        F.expr(f"bool_or({is_match}) AS _agrees")
    )
    return flagged_df.filter("_agrees IS NOT TRUE").select(key).distinct()


def replay_versions(
    opening: DataFrame,
    observations_df: DataFrame,
    published_df: DataFrame,
    spec: DimensionSpec,
) -> DataFrame:
    """Rebuild the rows that `scd2` would produce by merging observations into `opening` in order.

    Observations are ordered by `loaded_at`. Each published surrogate key goes to the version that
    covers the date for which it was assigned. An additional observation can split a version or move
    its start earlier but cannot merge two, so every key maps to a distinct version. The exception
    is an observation that overwrites a version, such as the second on the same day: the next
    version may then no longer be a change, and is dropped along with its key. Versions that cover
    no such date have no key yet.
    """
    key = spec.business_key
    current_df = opening.filter("current_flag = 1")
    changes_df = _collect_state_changes(current_df, observations_df, spec)

    row_changes = "if(current_flag = 1, _changes, NULL)"
    overwrite = (
        f"try_element_at(filter({row_changes}, change -> change.day <= start_date), -1)"
    )
    next_change_date = (
        f"get(filter({row_changes}, change -> change.day > start_date), 0).day"
    )
    updates = {
        name: f"nvl2(_overwriting, _overwriting.state.{quoted(name)}, {quoted(name)})"
        for name in spec.attributes
    }
    updates["current_flag"] = "nvl2(_ending, 0, current_flag)"
    updates["end_date"] = "nvl(date_sub(_ending, 1), end_date)"
    updated_opening_df = (
        opening.join(changes_df, key, "left")
        .selectExpr(
            "*", f"{overwrite} AS _overwriting", f"{next_change_date} AS _ending"
        )
        .selectExpr(
            *(f"{updates.get(n, quoted(n))} AS {quoted(n)}" for n in opening.columns)
        )
    )

    latest_starts_df = current_df.groupBy(key).agg(
        F.expr("max(start_date) AS _last_start")
    )
    keys_agg = F.expr(
        f"collect_list(struct({KEYED_ON}, {quoted(spec.surrogate_key)})) AS _keys"
    )
    surrogate_keys_df = (
        published_df.filter(f"{KEYED_ON} IS NOT NULL").groupBy(key).agg(keys_agg)
    )
    intervals = "transform(_changes, (c, i) -> struct(c.state, c.day, get(_changes, i + 1).day))"
    in_interval = f"k.{KEYED_ON} >= start_date AND (k.{KEYED_ON} >= _next) IS NOT TRUE"
    new_versions_df = (
        changes_df.join(latest_starts_df, key, "left")
        .join(surrogate_keys_df, key, "left")
        .selectExpr("*", f"inline({intervals}) AS (_state, start_date, _next)")
        .filter("(start_date <= _last_start) IS NOT TRUE")
        .withColumn("_key", F.expr(f"array_min(filter(_keys, k -> {in_interval}))"))
        .selectExpr(
            *(quoted(key), "_key.*", "_state.*", "start_date"),
            "int(_next IS NULL) AS current_flag",
            "date_sub(_next, 1) AS end_date",
        )
    )
    return union_all([updated_opening_df, new_versions_df])


def _collect_state_changes(
    current_df: DataFrame, observations_df: DataFrame, spec: DimensionSpec
) -> DataFrame:
    """Return a sorted array per member of each `day` it changed and that day's final `state`.

    Observations are not changes while they match any current opening row. From the first mismatch
    on, all current rows share one state, so each observation is compared only to the previous one.
    """
    key = quoted(spec.business_key)
    state = f"{spec.state()} AS _state"
    opening_states_df = current_df.selectExpr(key, state, "true AS _opening").distinct()
    observed_states_df = observations_df.selectExpr(key, state, "loaded_at")
    window = f"OVER (PARTITION BY {key} ORDER BY loaded_at)"
    is_change = (
        f"bool_or(_opening IS NULL) {window} AND NOT _state <=> lag(_state) {window}"
    )
    return (
        observed_states_df.join(
            opening_states_df, [spec.business_key, "_state"], "left"
        )
        .withColumn("_is_change", F.expr(is_change))
        .filter("_is_change")
        .groupBy(key, F.expr("date(loaded_at) AS _day"))
        .agg(F.expr("max_by(_state, loaded_at) AS _state"))
        .groupBy(key)
        .agg(
            F.expr(
                "sort_array(collect_list(struct(_day AS day, _state AS state))) AS _changes"
            )
        )
    )
