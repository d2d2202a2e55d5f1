"""Pure-Python reference implementation of conversation repair."""

import hashlib
import itertools
import re
from collections import defaultdict

from tidings.llm.derivation import EditCosts

ROLES = ("user", "assistant")


def detect_faults(rows):
    seen, faults = set(), []
    for role, text in rows:
        non_whitespace = re.findall(r"[^\x20\x09-\x0D]", text)
        if not non_whitespace:
            faults.append("b")
        else:
            faults.append(
                "d"
                if (role, text) in seen
                else "." if non_whitespace[-1] in ".!?" else "t"
            )
        seen.add((role, text))
    return faults


def get_role_initials(rows):
    return "".join((role or "?")[0] for role, _ in rows)


def _candidate_edits(row, fault, costs):
    yield costs.delete, "D", []
    if fault not in "bd":
        truncation_penalty = costs.truncated * (fault == "t")
        yield truncation_penalty, "K", [row]
        yield from (
            (truncation_penalty + costs.rerole, "R", [(role, row[1])]) for role in ROLES
        )


def find_min_cost_repair(rows, costs=EditCosts(), exhaustive=False):
    """Return the minimum-cost repair as ``(cost, audit, turns)``.

    Unless ``exhaustive`` is set, prune the search to the best prefix for each final role.
    """

    def extend_prefixes(prefixes, edits):
        candidates = [
            (c + cost, a + edit, t + turns)
            for cost, edit, turns in edits
            for c, a, t in prefixes
        ]
        valid_prefixes = [
            prefix
            for prefix in candidates
            if re.fullmatch("s?(ua)*u?", get_role_initials(prefix[2]))
        ]
        if exhaustive:
            return valid_prefixes
        return list(
            {
                get_role_initials(prefix[2][-1:]): prefix
                for prefix in sorted(valid_prefixes, key=lambda x: x[:2])[::-1]
            }.values()
        )

    inserts = [
        (costs.insert * count, "I" * count, [(role, "") for role in roles])
        for count in range(3)
        for roles in itertools.permutations(ROLES, count)
    ]
    prefixes = extend_prefixes([(0, "", [])], inserts)
    for row, fault in zip(rows, detect_faults(rows)):
        prefixes = extend_prefixes(
            extend_prefixes(prefixes, _candidate_edits(row, fault, costs)), inserts
        )
    return min(
        (
            prefix
            for prefix in prefixes
            if re.fullmatch("(s?(ua)+)?", get_role_initials(prefix[2]))
        ),
        key=lambda x: x[:2],
    )


def reference_repairs(input_rows, costs=EditCosts()):
    """Map each ``conv_id`` to its expected report row (without the id) and repaired turns."""
    conversations = defaultdict(list)
    for conv_id, turn, role, text in input_rows:
        conversations[conv_id].append((turn, role, text or ""))
    repairs = {}
    for conv_id, raw_turns in conversations.items():
        rows = [
            row[1:]
            for row in sorted(
                raw_turns, key=lambda row: [(value is not None, value) for value in row]
            )
        ]
        turn_numbers = {turn for turn, _, _ in raw_turns if turn is not None}
        gaps = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        invalid_transitions = sum(
            a + b not in ("su", "ua", "au")
            for a, b in itertools.pairwise(get_role_initials(rows))
        )
        cost, audit, turns = find_min_cost_repair(rows, costs)
        repairs[conv_id] = (
            gaps,
            *map(detect_faults(rows).count, "bdt"),
            invalid_transitions,
            cost,
            audit,
        ), turns
    return repairs


def transcript_digest(turns):
    return hashlib.sha256(
        "\n".join(f"{role}:{text}" for role, text in turns).encode()
    ).hexdigest()
