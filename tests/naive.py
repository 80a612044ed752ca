"""Naive row-by-row reference implementations of the jobs that have no SQL equivalent."""

from __future__ import annotations

import json
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from datetime import datetime
from fractions import Fraction
from itertools import combinations, pairwise, zip_longest

import numpy as np


def _is_integer(value: object, bits: int) -> bool:
    return type(value) is int and -(2 ** (bits - 1)) <= value < 2 ** (bits - 1)


def _parse_time(text: object, separator: str) -> datetime | None:
    if text is None:
        return None
    if not re.fullmatch(
        rf"\d{{4}}-\d\d-\d\d{separator}\d\d:\d\d:\d\d(\.\d{{1,6}})?", str(text)
    ):
        raise ValueError(text)
    return datetime.fromisoformat(text)


def _parse_integer(text: str | None, bits: int) -> int | None:
    if text is None:
        return None
    if not re.fullmatch(r"-?[0-9]+", text) or not _is_integer(int(text), bits):
        raise ValueError(text)
    return int(text)


def _parse_response(text: str) -> tuple | None:
    try:
        record = json.loads(text)
        id, name, status, body = map(
            record.get, ["response_id", "username", "http_status", "body"]
        )
        fetched_at = _parse_time(record.get("fetched_at"), "T")
    except (ValueError, AttributeError):
        return None
    has_valid_strings = isinstance(name, str) and isinstance(body, str | None)
    has_valid_integers = _is_integer(id, 64) and (
        status is None or _is_integer(status, 32)
    )
    return (
        (id, name, status, body, fetched_at)
        if has_valid_strings and has_valid_integers
        else None
    )


def load_lines(lines: Iterable[tuple], existing_ids: set[int]) -> Iterator[tuple]:
    """Yield the load outcome and parsed fields for each raw response line."""
    seen_ids = set()
    for line_id, file_name, text in sorted(lines):
        fields = _parse_response(text)
        if fields is None:
            yield line_id, file_name, "malformed", *[None] * 5
            continue
        outcome = (
            "known"
            if fields[0] in existing_ids
            else "repeated" if fields[0] in seen_ids else "loaded"
        )
        seen_ids.add(fields[0])
        yield line_id, file_name, outcome, *fields


def _parse_dump_row(
    text: str, account_ids: set[int], existing_ids: set[int]
) -> str | tuple:
    escapes = {"\\": "\\", "t": "\t", "n": "\n", "r": "\r"}
    fields = [
        (
            None
            if field == r"\N"
            else re.sub(r"\\([\\tnr])", lambda m: escapes[m[1]], field)
        )
        for field in text.split("\t")
    ]
    if len(fields) != 7:
        return "bad_line"
    try:
        numbers = [
            _parse_integer(field, bits) for field, bits in zip(fields, (64, 64, 32))
        ]
        row = (*numbers, *fields[3:6], _parse_time(fields[6], " "))
    except ValueError:
        return "bad_value"
    if row[0] is None or len(row[4] or "") > 255:
        return "bad_value"
    if row[1] is not None and row[1] not in account_ids:
        return "unknown_account"
    return "duplicate" if row[0] in existing_ids else row


def import_lines(
    lines: Iterable[tuple], account_ids: set[int], existing_ids: set[int]
) -> Iterator[tuple]:
    """Yield the import outcome and parsed columns for each line of a profile dump."""
    existing_ids = set(existing_ids)
    for line_id, text in sorted(lines):
        row = _parse_dump_row(text, account_ids, existing_ids)
        if isinstance(row, str):
            yield line_id, row, *[None] * 7
        else:
            existing_ids.add(row[0])
            yield line_id, "imported", *row


def replay(
    accounts: Iterable[tuple],
    entries: Iterable[tuple],
    delete_requests: Iterable[tuple],
    fetches: Iterable[tuple] = (),
) -> tuple[list, dict]:
    """Replay upserts, deletes and fetches in event-time order.

    Return the final registry rows and a mapping from the ID of each (id, name, time) fetch to
    the matching active account ID, or None if there was no match at that time.
    """
    registry = {id: [name, status, created] for id, name, status, created in accounts}
    last_id = max(registry, default=0)
    account_by_fetch = {}
    events = [
        (time, 0, batch, n, name, status)
        for batch, n, time, name, status, *_ in entries
    ]
    events += [(time, 1, id, 0, name, None) for id, name, time in set(delete_requests)]
    events += [(time, 2, id, 0, name, None) for id, name, time in fetches]
    for time, event_type, source_id, _, name, status in sorted(events):
        matching_ids = sorted(
            id for id, account in registry.items() if account[0] == name
        )
        if event_type == 2:
            account_by_fetch[source_id] = next(
                (id for id in matching_ids if registry[id][1] == "active"), None
            )
        elif event_type == 1:
            if matching_ids:
                del registry[matching_ids[0]]
        elif matching_ids:
            for id in matching_ids:
                registry[id][1] = status
        else:
            last_id += 1
            registry[last_id] = [name, status, time]
    return [(id, *account) for id, account in registry.items()], account_by_fetch


def _edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


def find_similar_names(names: Iterable[str]) -> Iterator[tuple]:
    """Yield all pairs of names with an edit distance of at most 1 after normalization."""
    normalized = {
        name: name.strip(" ").removeprefix("@").encode().lower().decode()
        for name in names
    }
    for a, b in combinations(sorted(normalized), 2):
        if abs(len(normalized[a]) - len(normalized[b])) <= 1:
            distance = _edit_distance(normalized[a], normalized[b])
            if distance <= 1:
                yield a, b, distance


def exponential_moving_average(
    readings: Iterable[tuple], half_life_days: float = 7
) -> Iterator[tuple]:
    """Compute each account's exponential moving average using the recurrence relation."""
    state = {}
    for id, account, time, count, *_ in sorted(
        readings, key=lambda row: (row[2], row[0])
    ):
        last_time, average = state.get(account, (time, float(count)))
        weight = 0.5 ** ((time - last_time).total_seconds() / 86_400 / half_life_days)
        state[account] = time, weight * average + (1 - weight) * count
        yield id, account, state[account][1]


def _simplify_curve(points: list[tuple]) -> list[tuple]:
    if len(points) <= 2:
        return points
    (first_day, first_count), (last_day, last_count) = points[0], points[-1]
    slope = Fraction(last_count - first_count, (last_day - first_day).days)
    deviations = [
        abs(count - first_count - slope * (day - first_day).days)
        for day, count in points
    ]
    split_index = deviations.index(max(deviations))
    if deviations[split_index] <= max(1, Fraction(max(first_count, last_count), 100)):
        return [points[0], points[-1]]
    return (
        _simplify_curve(points[: split_index + 1])
        + _simplify_curve(points[split_index:])[1:]
    )


def build_curves(closing_counts: Iterable[tuple]) -> dict[int, list[tuple]]:
    """Group (day, closing count) pairs by account, sorted by day."""
    by_account = defaultdict(list)
    for account, day, count, *_ in sorted(closing_counts):
        by_account[account].append((day, count))
    return by_account


def turning_points(closing_counts: Iterable[tuple]) -> Iterator[tuple]:
    """Yield each curve's turning points using recursive simplification with exact fractions."""
    for account, curve in build_curves(closing_counts).items():
        simplified = _simplify_curve(curve)
        slopes = [(b[1] - a[1]) / (b[0] - a[0]).days for a, b in pairwise(simplified)]
        for point, slope in zip_longest(simplified, slopes):
            yield account, *point, slope


def daily_count_vectors(
    closing_counts: Iterable[tuple], days: list
) -> dict[int, list[int]]:
    """Forward-fill counts over `days` for accounts with a count on or before the first day."""
    return {
        account: [[count for day, count in curve if day <= as_of][-1] for as_of in days]
        for account, curve in build_curves(closing_counts).items()
        if curve[0][0] <= days[0]
    }


def components(nodes: Iterable[int], edges: Iterable[tuple]) -> list[tuple]:
    """Return each node with the minimum node ID and size of its connected component."""
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node.update(dict.fromkeys(merged, merged))
    return [
        (node, min(component), len(component))
        for node, component in component_by_node.items()
    ]


def connected_components(
    account_ids: set[int], profiles: Iterable[tuple]
) -> list[tuple]:
    """Return the connected components of accounts that have used the same picture or link."""
    accounts_by_attribute = defaultdict(set)
    for _, account, _, url, _, biography, _ in profiles:
        picture = (url or "").split("?")[0]
        if picture and not picture.endswith("/blank.jpg"):
            accounts_by_attribute["picture", picture].add(account)
        for link in re.findall(r"https?://\S*", biography or "", re.ASCII):
            accounts_by_attribute["link", link.rstrip("/.,")].add(account)
    edges = [
        edge
        for group in accounts_by_attribute.values()
        for edge in pairwise(group & account_ids)
    ]
    return components(account_ids, edges)


def pagerank(nodes: list[int], edges: set[tuple]) -> dict[int, float]:
    """Compute exact PageRank scores by solving the linear system."""
    num_nodes = len(nodes)
    out_degree = Counter(source for source, _ in edges)
    transitions = np.zeros((num_nodes, num_nodes))
    transitions[:, [i for i, node in enumerate(nodes) if not out_degree[node]]] = (
        1 / num_nodes
    )
    for source, target in edges:
        transitions[nodes.index(target), nodes.index(source)] = 1 / out_degree[source]
    scores = np.linalg.solve(
        np.eye(num_nodes) - 0.85 * transitions, np.full(num_nodes, 0.15 / num_nodes)
    )
    return dict(zip(nodes, scores))


def modularity(edges: set[tuple], community: dict[int, int]) -> float:
    """Compute the modularity of a community assignment on an undirected graph."""
    internal_edges = sum(community[a] == community[b] for a, b in edges)
    volumes = Counter(community[node] for edge in edges for node in edge)
    return internal_edges / len(edges) - sum(
        (v / (2 * len(edges))) ** 2 for v in volumes.values()
    )
