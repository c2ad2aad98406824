"""A deliberately naive, one-message-at-a-time replication model used as the reference in tests."""

from __future__ import annotations

import math

import pandas as pd


def _same(a, b) -> bool:
    if a is None or (isinstance(a, float) and math.isnan(a)) or a is pd.NaT:
        return b is None or (isinstance(b, float) and math.isnan(b)) or b is pd.NaT
    return a == b


def _cell(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def message_reasons(log: pd.DataFrame, key: str, limits: dict[str, int]) -> dict[tuple, str | None]:
    """Verdict per (_pub, _seq), checking rules row by row in the stated order."""
    out = {}
    rows = log.drop_duplicates(subset=[c for c in log.columns if c != "_updated"] + ["__upd"])
    for (pub, seq), g in rows.groupby(["_pub", "_seq"], dropna=False):
        recs = g.to_dict("records")
        reason = None
        if any(_cell(r["_ver"]) != 1 for r in recs):
            reason = "unsupported_version"
        elif any(r["_op"] not in ("I", "U", "D") for r in recs):
            reason = "unknown_operation"
        elif any(_cell(r[key]) is None for r in recs):
            reason = "null_key"
        elif any(c in list(r["_updated"]) and _cell(r[c]) is not None and len(r[c]) > n
                 for r in recs for c, n in limits.items()):
            reason = "too_long"
        elif g[key].duplicated().any():
            reason = "duplicate_key"
        out[(pub, seq)] = reason
    return out


def serial_apply(base: pd.DataFrame, log: pd.DataFrame, key: str, columns: list[str],
                 limits: dict[str, int]) -> dict:
    """Replica as {key: {column: value}} after applying valid messages in (_seq, _pub) order."""
    log = log.copy()
    log["__upd"] = log["_updated"].map(lambda a: "\u0001".join(a) if a is not None else None)
    verdict = message_reasons(log, key, limits)
    rows = log.drop_duplicates(subset=[c for c in log.columns if c != "_updated"])
    state = {r[key]: {c: _cell(r[c]) for c in columns} for r in base.to_dict("records")}
    for (pub, seq), g in sorted(rows.groupby(["_pub", "_seq"], dropna=False), key=lambda kv: (kv[0][1], kv[0][0])):
        if verdict[(pub, seq)] is not None:
            continue
        for r in g.to_dict("records"):
            k = r[key]
            if r["_op"] == "I":
                if k not in state:
                    state[k] = {c: _cell(r[c]) for c in columns}
            elif r["_op"] == "U":
                if k in state:
                    for c in r["_updated"]:
                        if c in state[k] and c != key:
                            state[k][c] = _cell(r[c])
            elif r["_op"] == "D":
                state.pop(k, None)
    return state


def serial_history(base: pd.DataFrame, log: pd.DataFrame, key: str, columns: list[str], limits: dict[str, int]):
    """(versions, noop) from the same loop: versions as (key, version, from_seq, to_seq) and per-column
    [assignments, unchanged] counts of applied updates."""
    log = log.copy()
    log["__upd"] = log["_updated"].map(lambda a: "\u0001".join(a) if a is not None else None)
    verdict = message_reasons(log, key, limits)
    rows = log.drop_duplicates(subset=[c for c in log.columns if c != "_updated"])
    state = {r[key]: {c: _cell(r[c]) for c in columns} for r in base.to_dict("records")}
    open_v = {k: [k, 1, None, None] for k in state}
    versions, count = [], {k: 1 for k in state}
    noop = {c: [0, 0] for c in columns if c != key}
    for (pub, seq), g in sorted(rows.groupby(["_pub", "_seq"], dropna=False), key=lambda kv: (kv[0][1], kv[0][0])):
        if verdict[(pub, seq)] is not None:
            continue
        for r in g.to_dict("records"):
            k = r[key]
            if r["_op"] == "I" and k not in state:
                state[k] = {c: _cell(r[c]) for c in columns}
                count[k] = count.get(k, 0) + 1
                open_v[k] = [k, count[k], seq, None]
            elif r["_op"] == "U" and k in state:
                for c in r["_updated"]:
                    if c in state[k] and c != key:
                        noop[c][0] += 1
                        if _same(state[k][c], _cell(r[c])):
                            noop[c][1] += 1
                        state[k][c] = _cell(r[c])
                open_v[k][3] = seq
                versions.append(tuple(open_v[k]))
                count[k] += 1
                open_v[k] = [k, count[k], seq, None]
            elif r["_op"] == "D" and k in state:
                state.pop(k)
                open_v[k][3] = seq
                versions.append(tuple(open_v.pop(k)))
    versions += [tuple(v) for v in open_v.values()]
    return versions, noop
