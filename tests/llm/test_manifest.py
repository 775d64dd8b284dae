"""The dataset manifest against trees built node by node."""

import collections
import hashlib

import pytest
from pyspark.sql import functions as F

from usagelens.llm.merkle_manifest import proven_rows

SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string, received string"
LARGE = 2**60 + 1  # no float holds it


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(*values):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def root_and_proofs(nodes):
    """The root, and for each node its siblings' texts before and after it, level by level."""
    proofs, below = [[] for _ in nodes], [[k] for k in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(k, min(k + 3, len(nodes))) for k in range(0, len(nodes), 3)]
        for run in runs:
            for k in run:
                for start in below[k]:
                    proofs[start].append(("".join(nodes[run[0]:k]), "".join(nodes[k + 1:run[-1] + 1])))
        below = [[start for k in run for start in below[k]] for run in runs]
        nodes = [digest("".join(nodes[k] for k in run)) for run in runs]
    return nodes[0], proofs


def expected(rows):
    sources = collections.defaultdict(list)
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf(*r[:5]))):
        sources[row[1]].append(row)
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = [root_and_proofs([leaf(*r[:5]) for r in sources[name]]) for name in names]
    root, upper = root_and_proofs([subroot for subroot, _ in trees])
    for name, (subroot, proofs), above in zip(names, trees, upper):
        for row, proof in zip(sources[name], proofs):
            found = leaf(*row[:4], row[5])
            for before, after in proof + above:
                found = digest(before + found + after)
            siblings = digest("".join(before + after for before, after in proof + above))
            yield row[0], leaf(*row[:5]), subroot, root, siblings, found, found == root


@pytest.fixture(scope="module")
def rows():
    """Made-up rows, some of them changed on their way, with nulls and repeats."""
    out = [(k, f"s{k % 7 if k % 2 else 0}", "en", k, f"text {k}\nö", f"text {k}\nö" if k % 3 else f"text {k}") for k in range(150)]
    odd = [(None, None, None, None, None, None), (LARGE, None, "de", 0, "", ""), (LARGE, None, "de", 0, "", ""), (7, "", "fr", -1, "x", None)]
    return out + odd + [(3, "alone", None, None, None, "no longer null")]


@pytest.mark.parametrize("levels", [1, 2, 8])
def test_manifest_equals_trees_built_node_by_node(spark, rows, levels):
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("number", F.lit("clash")).withColumn("tree", F.lit(0))
    got = proven_rows(docs, received={"text": "received"}, levels=levels).collect()
    assert collections.Counter(map(tuple, got)) == collections.Counter(expected(rows))


def test_one_row_is_its_own_root_and_an_empty_table_has_none(spark, rows):
    one = proven_rows(spark.createDataFrame(rows[:1], SCHEMA)).first()
    assert one.leaf == one.subroot == one.root == one.folded_root and one.verified and one.proof_sha256 == digest("")
    assert proven_rows(spark.createDataFrame([], SCHEMA)).count() == 0
