"""Pure-Python reference for conversation repair, using best-first search over edit sequences."""

import hashlib
import heapq
import re
from itertools import pairwise

WHITESPACE = " \t\n\x0b\x0c\r"
WELL_FORMED = re.compile("(s?(ua)+)?")
COMPLETABLE = re.compile("s?(ua)*u?")


def detect_faults(rows):
    messages = [(role, text) for _, role, text in rows]
    for index, (role, text) in enumerate(messages):
        if not text.strip(WHITESPACE):
            yield "blank"
        elif (role, text) in messages[:index]:
            yield "duplicate"
        else:
            yield None if text.rstrip(WHITESPACE)[-1] in ".!?" else "truncated"


def find_min_cost_repair(rows, faults, costs=(2, 3, 2, 1)):
    """Return the cost, edit script and ``(role, text)`` rows of the minimum-cost repair."""
    relabel_cost, delete_cost, insert_cost, truncation_cost = costs
    queue, visited = [(0, "", 0, ())], set()
    while True:
        cost, edit_script, position, repaired = heapq.heappop(queue)
        role_codes = "".join(role[:1] or "?" for role, _ in repaired)
        if (
            not COMPLETABLE.fullmatch(role_codes)
            or (position, role_codes[-1:]) in visited
        ):
            continue
        if position == len(rows) and WELL_FORMED.fullmatch(role_codes):
            return cost, edit_script, repaired
        visited.add((position, role_codes[-1:]))
        transitions = [
            (insert_cost, "I", 0, [(role, "")]) for role in ("user", "assistant")
        ]
        if position < len(rows):
            transitions.append((delete_cost, "D", 1, []))
        if position < len(rows) and faults[position] in (None, "truncated"):
            (_, original_role, text), penalty = rows[position], truncation_cost * bool(
                faults[position]
            )
            transitions.append((penalty, "K", 1, [(original_role, text)]))
            transitions += [
                (relabel_cost + penalty, "R", 1, [(role, text)])
                for role in ("user", "assistant")
            ]
        for edit_cost, edit, step, new_rows in transitions:
            heapq.heappush(
                queue,
                (
                    cost + edit_cost,
                    edit_script + edit,
                    position + step,
                    (*repaired, *new_rows),
                ),
            )


def build_repair_report(rows):
    """Return the report's column values and the repaired rows for ``(turn, role, text)`` rows."""
    rows = sorted(rows, key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
    faults = list(detect_faults(rows))
    turns = {turn for turn, _, _ in rows} - {None}
    cost, edit_script, repaired = find_min_cost_repair(rows, faults)
    return (
        max(turns) - min(turns) + 1 - len(turns) if turns else 0,
        *map(faults.count, ("blank", "duplicate", "truncated")),
        sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in pairwise(rows)),
        cost,
        edit_script,
        hashlib.sha256("\n".join(map(":".join, repaired)).encode()).hexdigest(),
    ), repaired
