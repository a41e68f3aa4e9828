"""Row-by-row reference implementations used to verify the set-based dimension merges."""

from collections import defaultdict
from datetime import timedelta


def rank(row, spec):
    return [(row[name] is None, row[name]) for name in spec.attributes]


def group_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        if row[key] is not None:
            groups[row[key]].append(row)
    return groups


def opened(rows, spec):
    return [row | {"opening_key": row[spec.surrogate_key]} for row in rows]


def merge(dimension, batch, spec, scd_type, effective_date=None):
    """Merge into `dimension` in place. `scd_type`: 'type 0', 'type 1', 'type 2' or 'type 2 legacy'."""
    existing = group_by(dimension, spec.business_key)
    for key, candidates in group_by(batch, spec.business_key).items():
        top_ranked = min(candidates, key=lambda row: rank(row, spec))
        incoming = {name: top_ranked[name] for name in spec.member_columns}
        if scd_type.startswith("type 2"):
            dimension += _build_new_versions(
                existing[key],
                incoming,
                effective_date,
                legacy=scd_type.endswith("legacy"),
            )
        elif not existing[key]:
            dimension.append(incoming)
        elif scd_type == "type 1":
            for row in existing[key]:
                row.update(incoming)


def _build_new_versions(versions, incoming, effective_date, legacy):
    current = [row for row in versions if row["current_flag"] == 1]
    if any(
        incoming.items() <= row.items() for row in (versions if legacy else current)
    ):
        return []
    expiry = {"current_flag": 0, "end_date": effective_date - timedelta(1)}
    for row in current:
        row.update(expiry if row["start_date"] < effective_date else incoming)
    if any(row["current_flag"] for row in current):
        return []
    return [incoming | {"current_flag": 1, "start_date": effective_date}]


def get_latest_record(rows, spec):
    latest = max(row["loaded_at"] for row in rows)
    return min(
        (row for row in rows if row["loaded_at"] == latest), key=lambda r: rank(r, spec)
    )


def build_streaming_dimension(opening, updates, spec):
    dimension = opened(opening, spec)
    existing = group_by(dimension, spec.business_key)
    for key, rows in group_by(updates, spec.business_key).items():
        latest = get_latest_record(rows, spec)
        latest = latest | {"last_loaded_at": latest["loaded_at"]}
        for row in existing[key]:
            row.update(latest)
        if not existing[key]:
            dimension.append(latest)
    return dimension


def build_streaming_history(updates, spec):
    history = []
    for rows in group_by(updates, spec.business_key).values():
        rows_by_day = group_by(
            [row | {"day": row["loaded_at"].date()} for row in rows], "day"
        )
        version = None
        for day in sorted(rows_by_day):
            state = get_latest_record(rows_by_day[day], spec)
            if version is None or rank(version, spec) != rank(state, spec):
                if version:
                    version.update(current_flag=0, end_date=day - timedelta(1))
                history.append(
                    version := state | {"current_flag": 1, "start_date": day}
                )
    return history


def select_columns(rows, columns):
    return [[row.get(name) for name in columns] for row in rows]


def assert_valid_surrogate_keys(dimension_df, spec):
    key_pairs = dimension_df.select(spec.surrogate_key, "opening_key").collect()
    max_initial_key = max(initial_key or 0 for _, initial_key in key_pairs)
    assert len({key for key, _ in key_pairs}) == len(key_pairs)
    assert all(
        key > max_initial_key if initial_key is None else key == initial_key
        for key, initial_key in key_pairs
    )
