"""The Merkle manifest against a tree built row by row; all rows are made up for the test."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from dimforge.llm.manifest import fold, manifest, row_digest

ROWS = "id long, grp string, text string, node string, place long"  # the last two clash with names inside


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(nodes: list[str]) -> tuple[str, list[list[tuple[int, str]]]]:
    """The last node, and each first node's path: its index in its run and the others of the run."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, path in enumerate(paths):
            run = nodes[at[i] // 8 * 8:][:8]
            path.append((at[i] % 8, "".join(run[:at[i] % 8] + run[at[i] % 8 + 1:])))
            at[i] //= 8
        nodes = [digest(*nodes[i:i + 8]) for i in range(0, len(nodes), 8)]
    return nodes[0], paths


def expected(rows: list[tuple]) -> list[tuple]:
    leaf = lambda r: digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in r[:3]))
    groups = sorted({r[1] for r in rows}, key=lambda g: (g is not None, (g or "").encode()))
    members = [sorted((r[0] is not None, r[0] or 0, leaf(r)) for r in rows if r[1] == g) for g in groups]
    trees = [tree([m[2] for m in own]) for own in members]
    root, above = tree([t[0] for t in trees]) if trees else ("", [])
    return [(m[1] if m[0] else None, m[2], subroot, root, [p for p, _ in path + up], [o for _, o in path + up])
            for own, (subroot, paths), up in zip(members, trees, above) for m, path in zip(own, paths)]


@pytest.mark.parametrize("case", ["mixed", "one group", "single rows", "one row", "empty"])
def test_manifest_equals_a_tree_built_row_by_row(spark, case):
    pick = random.Random(5)
    ids = pick.sample(range(-3000, 3000), 1300) + [63, 2**62, -2**63, None, None, 7, 7]
    rows = {
        "mixed": [(i, pick.choice(["a", "a", "a", "é", "B", None, ""]), pick.choice(["x", "", None, "ÄÖ y"]), "n", 1) for i in ids],
        "one group": [(i, "a", "t", "n", 1) for i in range(520)],
        "single rows": [(i, f"g{i}", "t", "n", 1) for i in range(20)],
        "one row": [(5, None, None, None, None)],
        "empty": [],
    }[case]
    table = spark.createDataFrame(rows + rows[:3], ROWS).repartition(3)  # three rows occur twice
    found = manifest(table, "grp", "id", row_digest(F.col("id"), F.col("grp"), F.col("text"))).collect()
    names = ["id", "leaf", "subroot", "root", "places", "others"]
    assert sorted(str([r[c] for c in names]) for r in found) == sorted(str(list(r)) for r in expected(rows + rows[:3]))
    assert all(r.verified and r.folded_root == r.root for r in found)


def test_a_changed_row_does_not_verify(spark):
    table = spark.createDataFrame([(i, "g", f"T{i}", None, None) for i in range(70)], ROWS)
    claimed = row_digest(F.when(F.col("id") == 9, F.lower("text")).otherwise(F.col("text")))
    found = manifest(table, "grp", "id", row_digest(F.col("text")), claimed).collect()
    assert [r.id for r in found if not r.verified] == [9]
    assert all(fold(r.leaf, r.places, r.others) == r.root for r in found)
